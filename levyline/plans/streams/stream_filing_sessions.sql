WITH gaps AS (
    SELECT *, filing_date - lag(filing_date) OVER (PARTITION BY nric ORDER BY filing_date) AS gap
    FROM valid_records
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY nric ORDER BY filing_date) AS session_no
    FROM gaps
)
SELECT nric, min(filing_date) AS first_date, max(filing_date) AS last_date, count(*) AS filings,
       min(tax_payable) AS min_payable, max(tax_payable) AS max_payable
FROM numbered
GROUP BY nric, session_no
