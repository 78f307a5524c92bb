SELECT unnest(content), last_record_id, row_number() OVER history AS version,
       timezone('UTC', content.filing_date::TIMESTAMP) AS effective_start,
       lead(effective_start, 1, TIMESTAMPTZ '2262-04-11 00:00:00+08') OVER history AS effective_end,
       lead(last_record_id) OVER history IS NULL AS is_current
FROM (SELECT content, max(record_id) AS last_record_id FROM valid_records GROUP BY ALL)
WINDOW history AS (PARTITION BY content.return_key ORDER BY content.filing_date, last_record_id)
