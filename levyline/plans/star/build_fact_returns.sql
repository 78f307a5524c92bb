SELECT row_number() OVER (ORDER BY record_id) AS return_id, unnest(content)
FROM valid_records
