SELECT DISTINCT geo_id, postal_code, region
FROM valid_records
