WITH filings AS (
    SELECT unnest(content), false AS streamed, version AS place FROM stored_filings
    UNION ALL
    SELECT unnest(content), true, record_id FROM valid_records
),
counted AS (
    FROM filings
    QUALIFY row_number() OVER (PARTITION BY return_key ORDER BY filing_date DESC, streamed DESC, place DESC) = 1
)
SELECT assessment_year, count(*) AS return_count, count(*) FILTER (streamed) AS streamed_returns,
       coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
       coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid
FROM counted
GROUP BY ALL
