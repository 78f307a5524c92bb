WITH filings AS (
    FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY nric, assessment_year ORDER BY filing_date DESC, record_id DESC) = 1
)
SELECT region, assessment_year, count(*) AS return_count,
       coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
       coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid
FROM filings
GROUP BY ALL
