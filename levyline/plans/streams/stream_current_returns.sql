SELECT nric, assessment_year, record_id, filing_date, annual_income, tax_payable, tax_paid,
       count(*) OVER filings AS submissions, min(filing_date) OVER filings AS first_filing_date
FROM valid_records
WINDOW filings AS (PARTITION BY nric, assessment_year)
QUALIFY row_number() OVER (filings ORDER BY filing_date DESC, record_id DESC) = 1
