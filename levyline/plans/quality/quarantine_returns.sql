SELECT record_id, run_no, row_id, source_file, nric, postal_code, assessment_year, filing_date,
       string_agg(rule, ',' ORDER BY rule_no) AS failed_rules
FROM rule_results
WHERE NOT passed
GROUP BY ALL
