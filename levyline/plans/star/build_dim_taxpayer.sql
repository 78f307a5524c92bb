SELECT min(record_id) AS first_record_id, taxpayer_id, nric, full_name, filing_status,
       residential_status, number_of_dependents, occupation, postal_code, housing_type, geo_id
FROM valid_records
GROUP BY ALL
