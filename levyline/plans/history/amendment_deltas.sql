SELECT return_key, version, lag(version) OVER history AS previous_version,
       (filing_date - lag(filing_date) OVER history)::INT AS days_later,
       (annual_income - lag(annual_income) OVER history)::DECIMAL(28, 2) AS income_change,
       (total_reliefs - lag(total_reliefs) OVER history)::DECIMAL(28, 2) AS reliefs_change,
       (tax_payable - lag(tax_payable) OVER history)::DECIMAL(28, 2) AS payable_change,
       (tax_paid - lag(tax_paid) OVER history)::DECIMAL(28, 2) AS paid_change,
       (tax_payable - first_value(tax_payable) OVER history)::DECIMAL(28, 2) AS payable_since_first,
       lag(created_at) OVER history > created_at AS out_of_order
FROM stored_returns
WINDOW history AS (PARTITION BY return_key ORDER BY version)
QUALIFY previous_version IS NOT NULL
