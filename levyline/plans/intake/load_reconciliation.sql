WITH loaded AS (
    SELECT record_id
    FROM valid_records v
    JOIN delivered_records USING (record_id)
    WHERE NOT is_late AND NOT EXISTS (FROM stored_filings s WHERE s.content IS NOT DISTINCT FROM v.content)
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY run_ts, record_id) = 1
)
SELECT run_no,
       CASE
           WHEN is_late THEN 'late'
           WHEN NOT is_valid THEN 'quarantined'
           WHEN loaded.record_id IS NULL THEN 'repeated'
           ELSE 'loaded'
       END AS outcome,
       count(*) AS row_count,
       coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
       coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid
FROM validated_records
JOIN delivered_records USING (record_id)
LEFT JOIN loaded USING (record_id)
GROUP BY ALL
