SELECT q.record_id, q.run_no,
       CASE
           WHEN q.taxpayer_id IS NULL OR q.assessment_year IS NULL THEN 'untraceable'
           WHEN v.record_id IS NULL THEN 'open'
           ELSE 'resolved'
       END AS status,
       v.record_id AS resolved_record_id, v.run_no AS resolved_run_no
FROM validated_records q
LEFT JOIN validated_records v
    ON v.is_valid AND v.taxpayer_id = q.taxpayer_id AND v.assessment_year = q.assessment_year
    AND v.record_id > q.record_id
WHERE NOT q.is_valid
QUALIFY row_number() OVER (PARTITION BY q.record_id ORDER BY v.record_id) = 1
