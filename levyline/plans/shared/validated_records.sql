-- The cleaned records with their number in the run and their flags.
SELECT *,
       row_number() OVER (PARTITION BY run_no ORDER BY record_id) AS row_id,
       (annual_income::DECIMAL(28, 2) - total_reliefs - chargeable_income)::DECIMAL(28, 2) AS income_gap,
       regexp_full_match(nric, '[STFG][0-9]{7}[A-Z]') IS TRUE AS rule_nric_format,
       regexp_full_match(postal_code, '[0-9]{6}') IS TRUE AS rule_postal_code,
       (year(filing_date) > assessment_year) IS TRUE AS rule_filing_date_after_assessment,
       (abs(income_gap) <= 0.01) IS TRUE AS rule_chargeable_income,
       CASE
           WHEN lower(residential_status) = 'resident' THEN coalesce(cpf_contribution, 0) > 0
           WHEN lower(residential_status) IN ('non-resident', 'nonresident') THEN true
           WHEN residential_status IS NULL AND cpf_contribution > 0 THEN NULL
           ELSE false
       END AS rule_cpf_residency,
       rule_nric_format AS dq_completeness_pass,
       rule_postal_code AS dq_validity_pass,
       rule_filing_date_after_assessment AND rule_chargeable_income
           AND rule_cpf_residency IS NOT FALSE AS dq_accuracy_pass,
       dq_completeness_pass AND dq_validity_pass AND dq_accuracy_pass AS is_valid
FROM cleaned_records
