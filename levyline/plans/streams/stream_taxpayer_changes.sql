WITH people AS (
    FROM current_taxpayers QUALIFY version = max(version) OVER (PARTITION BY taxpayer_id)
)
SELECT record_id, taxpayer_id, if(version IS NULL, 'new', 'changed') AS change, version AS stored_version,
       if(version IS NULL, NULL, concat_ws(',',
           if(v.full_name IS DISTINCT FROM p.full_name, 'full_name', NULL),
           if(v.filing_status IS DISTINCT FROM p.filing_status, 'filing_status', NULL),
           if(v.residential_status IS DISTINCT FROM p.residential_status, 'residential_status', NULL),
           if(v.number_of_dependents IS DISTINCT FROM p.number_of_dependents, 'number_of_dependents', NULL),
           if(v.occupation IS DISTINCT FROM p.occupation, 'occupation', NULL),
           if(v.postal_code IS DISTINCT FROM p.postal_code, 'postal_code', NULL),
           if(v.housing_type IS DISTINCT FROM p.housing_type, 'housing_type', NULL))) AS changed_attributes
FROM valid_records v
LEFT JOIN people p USING (taxpayer_id)
WHERE changed_attributes IS DISTINCT FROM ''
