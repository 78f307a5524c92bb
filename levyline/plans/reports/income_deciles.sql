WITH placed AS (
    SELECT *,
           (1 + 10 * (rank() OVER (PARTITION BY assessment_year ORDER BY annual_income) - 1)
                // count(*) OVER (PARTITION BY assessment_year))::INT AS decile
    FROM stored_returns
    WHERE is_current
),
deciles AS (
    SELECT assessment_year, decile, count(*) AS return_count,
           min(annual_income) AS min_income, max(annual_income) AS max_income,
           sum(annual_income)::DECIMAL(28, 2) AS annual_income,
           coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable
    FROM placed
    GROUP BY ALL
)
SELECT *, tax_payable / nullif(annual_income, 0) AS effective_rate,
       tax_payable / nullif(sum(tax_payable) OVER (PARTITION BY assessment_year), 0) AS tax_share
FROM deciles
