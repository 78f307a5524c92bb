WITH people AS (
    FROM current_taxpayers QUALIFY version = max(version) OVER (PARTITION BY taxpayer_id)
)
SELECT unnest(content), f.version, people.version AS taxpayer_version, nric, full_name, filing_status,
       residential_status, number_of_dependents, occupation, people.postal_code, housing_type, geo_id, region
FROM stored_filings f
LEFT JOIN people USING (taxpayer_id)
LEFT JOIN stored_geo USING (geo_id)
WHERE f.is_current
