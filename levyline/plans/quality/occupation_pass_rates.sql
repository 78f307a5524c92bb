SELECT occupation, count(*) AS total_rows,
       avg(rule_nric_format::INT) AS nric_rate,
       avg(rule_postal_code::INT) AS postal_rate,
       avg(rule_filing_date_after_assessment::INT) AS filing_date_rate,
       avg(rule_chargeable_income::INT) AS income_rate,
       avg(coalesce(rule_cpf_residency, true)::INT) AS cpf_rate,
       avg(is_valid::INT) AS valid_rate
FROM validated_records
GROUP BY ALL
