WITH days AS (
    SELECT assessment_year, filing_date, count(*) AS return_count,
           coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
           coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid
    FROM stored_returns
    WHERE is_current
    GROUP BY ALL
)
SELECT d.*, sum(e.return_count)::BIGINT AS returns_to_date, sum(e.tax_paid)::DECIMAL(28, 2) AS paid_to_date,
       (sum(e.tax_paid) FILTER (d.filing_date - e.filing_date < 7))::DECIMAL(28, 2) AS paid_last_7_days
FROM days d
JOIN days e ON e.assessment_year = d.assessment_year AND e.filing_date <= d.filing_date
GROUP BY ALL
