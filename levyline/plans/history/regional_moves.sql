WITH moved AS (
    SELECT taxpayer_id, year(timezone('UTC', effective_start) + INTERVAL 8 HOUR)::INT AS move_year,
           lag(region) OVER history AS from_region, region AS to_region
    FROM stored_taxpayers t
    LEFT JOIN stored_geo USING (geo_id)
    WINDOW history AS (PARTITION BY taxpayer_id ORDER BY version)
    QUALIFY t.postal_code != lag(t.postal_code) OVER history
)
SELECT move_year, from_region, to_region, count(*) AS moves, count(DISTINCT taxpayer_id) AS taxpayers
FROM moved
GROUP BY ALL
