WITH folder AS (
    FROM identified_files QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_name)
)
SELECT file_name, 'Tax_source/2026/01/01/run_20260101T000000+0800/' || file_name AS landing_path,
       file_size, sha256(content) AS sha256
FROM folder
WHERE ends_with(file_name, '.csv') AND file_id NOT IN (SELECT file_id FROM processed_files)
