-- The records of the scheduled runs, and whether the watermark drops them.
SELECT record_id, run_ts, (assessment_year < watermark_before AND NOT allow_backfill) IS TRUE AS is_late
FROM cleaned_records
JOIN load_runs USING (run_no)
JOIN advance_watermark USING (run_no)
