SELECT taxpayer_id, version, attribute, lag(new_value) OVER history AS old_value, new_value,
       effective_start AS changed_at
FROM (SELECT * REPLACE (number_of_dependents::VARCHAR AS number_of_dependents) FROM stored_taxpayers)
UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (
    full_name, filing_status, residential_status, number_of_dependents, occupation, postal_code, housing_type))
WINDOW history AS (PARTITION BY taxpayer_id, attribute ORDER BY version)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
