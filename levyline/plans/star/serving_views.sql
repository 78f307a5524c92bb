SELECT 'dim_taxpayer_current' AS view_name, count(*) AS row_count, count(DISTINCT taxpayer_id) AS key_count,
       NULL::DECIMAL(28, 2) AS tax_paid
FROM current_taxpayers
UNION ALL
SELECT 'dim_geo', count(*), count(DISTINCT geo_id), NULL
FROM stored_geo
UNION ALL
SELECT 'fact_tax_returns', count(*), count(DISTINCT return_key), coalesce(sum(tax_paid), 0)::DECIMAL(28, 2)
FROM stored_returns
UNION ALL
SELECT 'datamart_tax_returns', count(*), count(DISTINCT return_key), coalesce(sum(tax_paid), 0)::DECIMAL(28, 2)
FROM refresh_datamart
