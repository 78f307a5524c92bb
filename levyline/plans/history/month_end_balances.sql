WITH versions AS (
    SELECT *, timezone('UTC', effective_start) AS opens, timezone('UTC', effective_end) AS closes
    FROM stored_returns
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(opens))::TIMESTAMP, max(opens), INTERVAL 1 MONTH))
           + INTERVAL 1 MONTH AS cut
    FROM versions
)
SELECT cut::DATE - 1 AS month_end, assessment_year, count(*) AS return_count,
       coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
       coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid,
       (coalesce(sum(tax_payable), 0) - coalesce(sum(tax_paid), 0))::DECIMAL(28, 2) AS outstanding
FROM months
JOIN versions ON opens < cut AND closes >= cut
GROUP BY cut, assessment_year
