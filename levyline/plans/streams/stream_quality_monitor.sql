SELECT run_no, rule, count(*) AS total_rows, count(*) FILTER (NOT passed) AS failed_rows,
       min(record_id) FILTER (NOT passed) AS first_failed_record_id, failed_rows / total_rows AS failure_rate
FROM rule_results
GROUP BY run_no, rule
