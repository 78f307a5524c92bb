SELECT min(record_id) AS record_id, arg_min(run_no, record_id) AS run_no,
       nric, assessment_year, filing_date, tax_payable, tax_paid, count(*) AS times_dropped
FROM valid_records v
JOIN delivered_records USING (record_id)
WHERE NOT EXISTS (FROM stored_filings s WHERE s.content IS NOT DISTINCT FROM v.content)
GROUP BY content, nric, assessment_year, filing_date, tax_payable, tax_paid
HAVING bool_and(is_late)
