WITH counts AS (
    SELECT run_no, run_ts, rule, count(*) AS total_rows, count(*) FILTER (NOT passed) AS failed
    FROM rule_results
    JOIN load_runs USING (run_no)
    GROUP BY ALL
),
compared AS (
    SELECT this.*, sum(earlier.total_rows) AS earlier_rows, sum(earlier.failed) / earlier_rows AS earlier_rate,
           (this.failed + sum(earlier.failed)) / (this.total_rows + earlier_rows) AS pooled
    FROM counts this
    LEFT JOIN counts earlier ON earlier.rule = this.rule AND earlier.run_ts < this.run_ts
    GROUP BY this.run_no, this.run_ts, this.rule, this.total_rows, this.failed
)
SELECT run_no, rule, total_rows, failed / total_rows AS failure_rate, earlier_rate,
       (failure_rate - earlier_rate)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / total_rows + 1 / earlier_rows)), 0) AS z_score,
       (z_score > 3) IS TRUE AS alarm
FROM compared
