WITH balances AS (
    SELECT region, taxpayer_id, nric, count(*) AS return_count,
           (sum(tax_payable) - sum(tax_paid))::DECIMAL(28, 2) AS arrears
    FROM refresh_datamart
    WHERE tax_payable IS NOT NULL AND tax_paid IS NOT NULL
    GROUP BY ALL
)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY arrears DESC, taxpayer_id)::INT AS position,
       * EXCLUDE (region)
FROM balances
WHERE arrears > 0
QUALIFY position <= 10
