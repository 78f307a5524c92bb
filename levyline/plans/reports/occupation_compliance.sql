SELECT occupation, count(*) AS return_count,
       coalesce(sum(tax_payable), 0)::DECIMAL(28, 2) AS tax_payable,
       coalesce(sum(tax_paid), 0)::DECIMAL(28, 2) AS tax_paid,
       coalesce(sum(tax_paid), 0) / nullif(sum(tax_payable), 0) AS compliance_ratio,
       count(*) FILTER (tax_paid < tax_payable) AS underpaid_returns,
       coalesce(sum(tax_payable - tax_paid) FILTER (tax_paid < tax_payable), 0)::DECIMAL(28, 2) AS shortfall
FROM refresh_datamart
GROUP BY occupation
