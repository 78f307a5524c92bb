SELECT 'fact_without_taxpayer' AS fault, taxpayer_id AS key_value, count(*) AS row_count
FROM stored_returns ANTI JOIN stored_taxpayers USING (taxpayer_id)
GROUP BY ALL
UNION ALL
SELECT 'fact_without_current_taxpayer', taxpayer_id, count(*)
FROM stored_returns SEMI JOIN stored_taxpayers USING (taxpayer_id) ANTI JOIN current_taxpayers USING (taxpayer_id)
GROUP BY ALL
UNION ALL
SELECT 'taxpayer_without_fact', taxpayer_id, count(*)
FROM stored_taxpayers ANTI JOIN stored_returns USING (taxpayer_id)
GROUP BY ALL
UNION ALL
SELECT 'taxpayer_without_geo', geo_id, count(*)
FROM stored_taxpayers ANTI JOIN stored_geo USING (geo_id)
GROUP BY ALL
UNION ALL
SELECT 'unused_geo', geo_id, 1
FROM stored_geo ANTI JOIN stored_taxpayers USING (geo_id)
UNION ALL
SELECT 'outdated_region', geo_id, 1
FROM stored_geo g LEFT JOIN sector_regions r ON sector = postal_code[:2]
WHERE g.region != coalesce(r.region, 'Unknown')
