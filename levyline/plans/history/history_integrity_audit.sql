WITH histories AS (
    SELECT 'stored_returns' AS table_name, return_key AS history_key, version, effective_start,
           effective_end, is_current
    FROM stored_returns
    UNION ALL
    SELECT 'stored_taxpayers', taxpayer_id, version, effective_start, effective_end, is_current
    FROM stored_taxpayers
),
checked AS (
    SELECT table_name, history_key, count(*) OVER whole AS versions,
           [if(sum(is_current::INT) OVER whole = 0, 'no_current', NULL),
            if(sum(is_current::INT) OVER whole > 1, 'many_current', NULL),
            if(version != row_number() OVER ordered, 'version_gap', NULL),
            if(effective_end < lead(effective_start) OVER ordered, 'interval_gap', NULL),
            if(effective_end > lead(effective_start) OVER ordered, 'overlap', NULL),
            if(effective_end < effective_start, 'negative_interval', NULL)] AS faults
    FROM histories
    WINDOW whole AS (PARTITION BY table_name, history_key),
           ordered AS (PARTITION BY table_name, history_key ORDER BY version)
)
SELECT DISTINCT table_name, history_key, fault, versions
FROM (SELECT *, unnest(faults) AS fault FROM checked)
WHERE fault IS NOT NULL
