SELECT record_id, source_file, taxpayer_id, nric, full_name, filing_status, assessment_year, filing_date,
       annual_income_sgd AS annual_income, chargeable_income_sgd AS chargeable_income,
       tax_payable_sgd AS tax_payable, tax_paid_sgd AS tax_paid, total_reliefs_sgd AS total_reliefs,
       number_of_dependents, occupation, residential_status, postal_code, housing_type,
       cpf_contributions_sgd AS cpf_contribution, foreign_income_sgd AS foreign_income,
       run_id AS created_run_id, run_id AS last_seen_run_id, run_ts AS ingested_at, local_date AS ingest_date
FROM tax_returns
JOIN named_runs USING (run_no)
