WITH loaded AS (
    SELECT DISTINCT file_id, file_name, file_size, to_timestamp(mtime_seconds) AS file_mtime, run_ts
    FROM identified_files
    JOIN load_runs USING (run_no)
    WHERE delivery_id IN (SELECT delivery_id FROM select_new_files WHERE decision = 'load')
)
SELECT file_id, file_name, file_size, file_mtime, processed_at AS first_processed_at,
       coalesce((SELECT max(run_ts) FROM loaded), processed_at) AS processed_at,
       is_new AND NOT EXISTS (FROM loaded) AS is_new
FROM processed_files
UNION ALL
SELECT *, max(run_ts) OVER (), run_ts = max(run_ts) OVER ()
FROM loaded
