-- One row per validated record and rule.
SELECT *,
       unnest([1, 2, 3, 4, 5]) AS rule_no,
       unnest(['rule_nric_format', 'rule_postal_code', 'rule_filing_date_after_assessment',
               'rule_chargeable_income', 'rule_cpf_residency']) AS rule,
       unnest([rule_nric_format, rule_postal_code, rule_filing_date_after_assessment,
               rule_chargeable_income, rule_cpf_residency]) AS passed
FROM validated_records
