SELECT run_no, field, count(*) AS total_rows,
       count(*) FILTER (is_missing) AS missing_values,
       count(*) FILTER (NOT is_missing AND value IS NULL) AS unreadable_values,
       count(DISTINCT value) AS distinct_values,
       max(length(raw))::INT AS max_length
FROM record_cells
GROUP BY ALL
