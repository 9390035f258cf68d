SELECT (3 - bit_count(grouping(country, category, fiscal_year)))::INT AS level,
       country, category, fiscal_year, count(*) AS po_lines,
       count(first_receipt_date) AS delivered_lines,
       sum(order_value)::DECIMAL(28, 2) AS order_value,
       sum(received_value)::DECIMAL(28, 2) AS received_value,
       sum(is_otif) / nullif(delivered_lines, 0) AS otif_rate,
       sum(is_on_time) / nullif(delivered_lines, 0) AS on_time_rate,
       sum(is_in_full) / nullif(delivered_lines, 0) AS in_full_rate,
       avg(lead_time_days) AS avg_lead_time_days
FROM described_order_lines
GROUP BY ROLLUP (country, category, fiscal_year)
