SELECT unnest(content) FROM valid_records
EXCEPT
SELECT unnest(content) FROM stored_filings
