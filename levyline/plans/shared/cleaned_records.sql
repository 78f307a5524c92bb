-- The raw records with typed fields.
WITH records AS (
    SELECT record_id, run_no, source_file, map(list(field), list(value)) AS v
    FROM record_cells
    GROUP BY ALL
)
SELECT record_id, run_no, source_file,
       v['taxpayer_id'] AS taxpayer_id,
       v['nric'] AS nric,
       v['full_name'] AS full_name,
       v['filing_status'] AS filing_status,
       v['residential_status'] AS residential_status,
       v['number_of_dependents']::INT AS number_of_dependents,
       v['occupation'] AS occupation,
       v['postal_code'] AS postal_code,
       v['housing_type'] AS housing_type,
       v['assessment_year']::INT AS assessment_year,
       v['filing_date']::DATE AS filing_date,
       v['annual_income']::DECIMAL(18, 2) AS annual_income,
       v['total_reliefs']::DECIMAL(18, 2) AS total_reliefs,
       v['chargeable_income']::DECIMAL(18, 2) AS chargeable_income,
       v['cpf_contribution']::DECIMAL(18, 2) AS cpf_contribution,
       v['foreign_income']::DECIMAL(18, 2) AS foreign_income,
       v['tax_payable']::DECIMAL(18, 2) AS tax_payable,
       v['tax_paid']::DECIMAL(18, 2) AS tax_paid
FROM records
