WITH levels AS (
    SELECT CASE grouping(region, postal_code) WHEN 0 THEN 'postal_code' WHEN 1 THEN 'region' ELSE 'total' END
               AS level,
           region, postal_code, count(*) AS return_count,
           coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
           coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid
    FROM refresh_datamart
    GROUP BY ROLLUP (region, postal_code)
)
SELECT *, tax_paid / (SELECT nullif(tax_paid, 0) FROM levels WHERE level = 'total') AS paid_share
FROM levels
