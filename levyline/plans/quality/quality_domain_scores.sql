WITH flags AS (
    SELECT run_no, unnest(['completeness', 'validity', 'accuracy']) AS domain,
           unnest([dq_completeness_pass, dq_validity_pass, dq_accuracy_pass]) AS passed
    FROM validated_records
)
SELECT run_no, domain, count(*) FILTER (passed) AS passing_rows, count(*) AS total_rows,
       floor(10000 * passing_rows / total_rows + 0.5) / 100 AS score_pct
FROM flags
GROUP BY run_no, domain
