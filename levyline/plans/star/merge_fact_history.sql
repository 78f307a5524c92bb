WITH run AS (FROM default_run),
line_up AS (
    SELECT content, 0 AS side, version AS place, return_id, is_current,
           created_run_id, last_seen_run_id, created_at, updated_at
    FROM stored_filings
    WHERE return_key IN (SELECT return_key FROM valid_records)
    UNION ALL
    SELECT content, 1, row_number() OVER (ORDER BY record_id) AS n, n, false, run_id, run_id, run_ts, run_ts
    FROM valid_records, run
),
survivors AS (
    SELECT * REPLACE (
               if(side = 1, first_value(created_run_id) OVER copies, created_run_id) AS created_run_id,
               if(side = 1, first_value(created_at) OVER copies, created_at) AS created_at),
           bool_or(is_current) OVER copies AS was_current
    FROM line_up
    WINDOW copies AS (PARTITION BY content ORDER BY side, place)
    QUALIFY lead(side) OVER copies IS NULL
)
SELECT return_id, unnest(content), created_run_id, last_seen_run_id, created_at,
       if(was_current AND lead(side) OVER history IS NOT NULL, run_ts, updated_at) AS updated_at,
       row_number() OVER history AS version,
       timezone('UTC', content.filing_date::TIMESTAMP) AS effective_start,
       lead(effective_start, 1, TIMESTAMPTZ '2262-04-11 00:00:00+08') OVER history AS effective_end,
       lead(side) OVER history IS NULL AS is_current
FROM survivors, run
WINDOW history AS (PARTITION BY content.return_key ORDER BY content.filing_date, updated_at, side, place)
UNION ALL BY NAME
FROM stored_returns
WHERE return_key NOT IN (SELECT return_key FROM valid_records)
