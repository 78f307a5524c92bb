SELECT return_key, f.version, f.taxpayer_id, assessment_year, f.created_at, tax_paid,
       t.version AS taxpayer_version, filing_status, occupation, t.postal_code, region
FROM stored_returns f
LEFT JOIN stored_taxpayers t
    ON t.taxpayer_id = f.taxpayer_id AND t.effective_start <= f.created_at AND f.created_at < t.effective_end
LEFT JOIN stored_geo USING (geo_id)
QUALIFY row_number() OVER (PARTITION BY return_key, f.version ORDER BY t.version DESC) = 1
