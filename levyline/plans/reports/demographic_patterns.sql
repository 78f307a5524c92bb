SELECT attribute, value, count(*) AS return_count,
       avg(annual_income) AS avg_annual_income, avg(chargeable_income) AS avg_chargeable_income,
       avg(tax_payable) AS avg_tax_payable, avg(tax_paid) AS avg_tax_paid
FROM refresh_datamart
UNPIVOT INCLUDE NULLS (value FOR attribute IN (full_name, filing_status, residential_status, occupation))
GROUP BY ALL
