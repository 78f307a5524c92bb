WITH people AS (
    FROM merge_taxpayer_history WHERE is_current QUALIFY version = max(version) OVER (PARTITION BY taxpayer_id)
),
marts AS (
    SELECT *, false AS is_new FROM refresh_datamart
    UNION ALL BY NAME
    SELECT f.*, nric, full_name, filing_status, residential_status, number_of_dependents, occupation,
           people.postal_code, housing_type, region, true AS is_new
    FROM merge_fact_history f
    LEFT JOIN people USING (taxpayer_id)
    LEFT JOIN merge_dim_geo USING (geo_id)
    WHERE f.is_current
),
keyed AS (
    SELECT *,
           (filing_date, annual_income, total_reliefs, chargeable_income, cpf_contribution, foreign_income,
            tax_payable, tax_paid) AS filing,
           (nric, full_name, filing_status, residential_status, number_of_dependents, occupation,
            postal_code, housing_type) AS person
    FROM marts
    QUALIFY version = max(version) OVER (PARTITION BY is_new, return_key)
)
SELECT new.return_key, if(old.return_key IS NULL, 'insert', 'update') AS change,
       change = 'insert' OR new.filing IS DISTINCT FROM old.filing AS return_changed,
       change = 'insert' OR new.person IS DISTINCT FROM old.person AS taxpayer_changed,
       change = 'insert' OR new.region IS DISTINCT FROM old.region AS region_changed,
       new.tax_payable, new.tax_paid, new.region
FROM keyed new
LEFT JOIN keyed old ON old.return_key = new.return_key AND NOT old.is_new
WHERE new.is_new AND (return_changed OR taxpayer_changed OR region_changed)
