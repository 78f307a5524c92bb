SELECT record_id, run_no, row_id, COLUMNS('^(rule|dq)_'), is_valid
FROM validated_records
