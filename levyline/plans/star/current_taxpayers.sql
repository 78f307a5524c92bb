SELECT taxpayer_id, version, nric, full_name, filing_status,
       residential_status, number_of_dependents, occupation, postal_code, housing_type, geo_id, effective_start
FROM stored_taxpayers
WHERE is_current
