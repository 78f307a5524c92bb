WITH in_force AS (
    FROM sector_revisions
    WHERE valid_from <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY sector ORDER BY valid_from DESC, revision_id DESC) = 1
)
SELECT g.region AS old_region, coalesce(r.region, g.region) AS new_region,
       count(DISTINCT geo_id) AS postal_codes, count(return_key) AS return_count,
       coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
       coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid
FROM stored_geo g
LEFT JOIN in_force r ON r.sector = g.postal_code[:2]
LEFT JOIN refresh_datamart USING (geo_id)
GROUP BY ALL
