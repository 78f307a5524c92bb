-- Every field of every raw record, with its cleaned value as text.
WITH cells AS (
    SELECT record_id, run_no, source_file, raw,
           replace(replace(sent_as, '_sgd', ''), 'contributions', 'contribution') AS field,
           ends_with(sent_as, '_sgd') AS is_money,
           regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_number
    FROM tax_returns
    UNPIVOT INCLUDE NULLS (raw FOR sent_as IN (COLUMNS(* EXCLUDE (record_id, run_no, source_file))))
)
SELECT record_id, run_no, source_file, field, raw,
       coalesce(raw, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') AS is_missing,
       CASE
           WHEN is_missing THEN NULL
           WHEN field IN ('nric', 'postal_code', 'residential_status', 'occupation')
               THEN regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
           WHEN field IN ('assessment_year', 'number_of_dependents')
               THEN if(is_number AND try_cast(raw AS DOUBLE) % 1 = 0,
                       try_cast(try_cast(raw AS DOUBLE) AS INT)::VARCHAR, NULL)
           WHEN field = 'filing_date'
               THEN if(regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw >= '0001',
                       try_cast(raw AS DATE)::VARCHAR, NULL)
           WHEN is_money THEN if(is_number, try_cast(raw AS DECIMAL(18, 2))::VARCHAR, NULL)
           ELSE raw
       END AS value
FROM cells
