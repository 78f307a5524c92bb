SELECT delivery_id, file_name, sha256(content) AS sha256,
       CASE
           WHEN min(delivery_id) OVER (PARTITION BY file_id, content) < delivery_id THEN 'unchanged'
           WHEN min(delivery_id) OVER (PARTITION BY file_id) < delivery_id THEN 'silent_edit'
           WHEN min(delivery_id) OVER (PARTITION BY content) < delivery_id THEN 'copy'
           WHEN min(delivery_id) OVER (PARTITION BY file_name) < delivery_id THEN 'revised'
           ELSE 'new'
       END AS verdict,
       min(delivery_id) OVER (PARTITION BY content) AS first_delivery_id
FROM identified_files
WHERE ends_with(file_name, '.csv')
