WITH RECURSIVE saved(turn, watermark) AS (
    SELECT 0::BIGINT, max(last_assessment_year) FROM load_state
    UNION ALL
    SELECT r.turn,
           greatest(watermark, (
               SELECT max(assessment_year) FROM cleaned_records c
               WHERE c.run_no = r.run_no AND (assessment_year < watermark AND NOT allow_backfill) IS NOT TRUE))
    FROM saved
    JOIN named_runs r ON r.turn = saved.turn + 1
),
checked AS (
    SELECT run_no, record_id, assessment_year, is_valid,
           b.watermark AS watermark_before, a.watermark AS watermark_after,
           (assessment_year < b.watermark AND NOT allow_backfill) IS TRUE AS is_late
    FROM named_runs r
    JOIN saved b ON b.turn = r.turn - 1
    JOIN saved a ON a.turn = r.turn
    LEFT JOIN validated_records USING (run_no)
)
SELECT run_no, watermark_before,
       count(record_id) FILTER (NOT is_late) AS kept_rows,
       count(record_id) FILTER (is_late) AS late_rows,
       watermark_after,
       max(assessment_year) FILTER (is_valid AND NOT is_late) AS highest_valid_year
FROM checked
GROUP BY ALL
