WITH years AS (
    SELECT assessment_year, count(*) AS return_count,
           coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
           coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid
    FROM stored_returns
    WHERE is_current
    GROUP BY ALL
)
SELECT this.*, (this.tax_paid - earlier.tax_paid) / nullif(earlier.tax_paid, 0) AS paid_growth
FROM years this
LEFT JOIN years earlier ON earlier.assessment_year = this.assessment_year - 1
