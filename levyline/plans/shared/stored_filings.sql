-- The stored returns with their content as one value.
SELECT *,
       struct_pack(return_key, taxpayer_id, assessment_year, filing_date, annual_income, total_reliefs,
                   chargeable_income, cpf_contribution, foreign_income, tax_payable, tax_paid) AS content
FROM stored_returns
