SELECT delivery_id, run_no, file_id,
       CASE
           WHEN NOT ends_with(file_name, '.csv') THEN 'ignore'
           WHEN file_id IN (SELECT file_id FROM processed_files) THEN 'known'
           WHEN run_ts > min(run_ts) OVER (PARTITION BY file_id) THEN 'repeat'
           ELSE 'load'
       END AS decision
FROM identified_files
JOIN load_runs USING (run_no)
