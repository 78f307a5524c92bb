SELECT date_trunc('week', filing_date)::DATE AS week_start, region, count(*) AS filings,
       coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
       coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid
FROM valid_records
GROUP BY ALL
