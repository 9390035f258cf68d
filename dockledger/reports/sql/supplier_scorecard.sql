SELECT supplier_code, supplier_name, country, count(*) AS po_lines,
       ((2000 * sum(is_otif) + po_lines) // (2 * po_lines) * 0.1)::DECIMAL(5, 1) AS otif_pct,
       ((2000 * sum(is_on_time) + po_lines) // (2 * po_lines) * 0.1)::DECIMAL(5, 1) AS on_time_pct,
       ((2000 * sum(is_in_full) + po_lines) // (2 * po_lines) * 0.1)::DECIMAL(5, 1) AS in_full_pct,
       trunc(avg(lead_time_days))::INT AS avg_lead_time_days,
       sum(order_value)::DECIMAL(28, 2) AS order_value
FROM described_order_lines
WHERE first_receipt_date IS NOT NULL
GROUP BY supplier_code, supplier_name, country
