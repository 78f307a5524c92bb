WITH filings AS (
    SELECT content, taxpayer_id, dense_rank() OVER (PARTITION BY return_key ORDER BY content) AS distinct_no,
           return_key, filing_date, record_id
    FROM valid_records
),
returns AS (
    SELECT unnest(content), max(distinct_no) OVER (PARTITION BY return_key) AS version
    FROM filings
    QUALIFY row_number() OVER (PARTITION BY return_key ORDER BY filing_date DESC, record_id DESC) = 1
),
people AS (
    FROM build_dim_taxpayer QUALIFY first_record_id = max(first_record_id) OVER (PARTITION BY nric)
)
SELECT returns.*, nric, full_name, filing_status,
       residential_status, number_of_dependents, occupation, postal_code, housing_type, region
FROM returns
JOIN people USING (taxpayer_id)
JOIN build_dim_geo USING (postal_code)
