WITH known AS (
    FROM stored_returns
    WHERE created_at <= TIMESTAMPTZ '2022-06-30 00:00:00+08'
    QUALIFY row_number() OVER (PARTITION BY return_key ORDER BY filing_date DESC, version DESC) = 1
),
latest AS (
    FROM stored_returns
    QUALIFY row_number() OVER (PARTITION BY return_key ORDER BY filing_date DESC, version DESC) = 1
)
SELECT return_key, k.version, k.assessment_year, k.filing_date, k.tax_payable, k.tax_paid,
       l.version AS latest_version, (l.tax_payable - k.tax_payable)::DECIMAL(28, 2) AS payable_restated
FROM known k
JOIN latest l USING (return_key)
