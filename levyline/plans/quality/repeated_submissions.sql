SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, nric, assessment_year,
       count(*) AS copies, count(DISTINCT run_no) AS runs, count(DISTINCT (run_no, source_file)) AS files
FROM cleaned_records
GROUP BY taxpayer_id, nric, full_name, filing_status,
       residential_status, number_of_dependents, occupation, postal_code, housing_type, assessment_year, filing_date,
         annual_income, total_reliefs, chargeable_income, cpf_contribution, foreign_income,
         tax_payable, tax_paid
HAVING count(*) > 1
