SELECT * EXCLUDE (run_no, source_file)
FROM cleaned_records
