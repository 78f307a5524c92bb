WITH files AS (
    SELECT run_no, source_file, count(*) AS total_rows, count(*) FILTER (NOT is_valid) AS quarantined_rows
    FROM validated_records
    GROUP BY ALL
),
worst AS (
    SELECT run_no, source_file, rule AS worst_rule
    FROM rule_results
    WHERE NOT passed
    GROUP BY run_no, source_file, rule, rule_no
    QUALIFY row_number() OVER (PARTITION BY run_no, source_file ORDER BY count(*) DESC, rule_no) = 1
)
SELECT files.*, quarantined_rows / total_rows AS failure_rate,
       sum(quarantined_rows) OVER run / sum(total_rows) OVER run AS run_failure_rate,
       quarantined_rows * sum(total_rows) OVER run > 2 * total_rows * sum(quarantined_rows) OVER run AS flagged,
       worst_rule
FROM files
LEFT JOIN worst USING (run_no, source_file)
WINDOW run AS (PARTITION BY run_no)
