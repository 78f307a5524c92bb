SELECT rule_nric_format, rule_postal_code, rule_filing_date_after_assessment, rule_chargeable_income,
       rule_cpf_residency, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable
FROM validated_records
WHERE NOT is_valid
GROUP BY 1, 2, 3, 4, 5
