SELECT supplier_code, count(*) AS po_lines, min(lead_time_days) AS min_days,
       quantile_cont(lead_time_days, 0.5) AS median_days,
       quantile_cont(lead_time_days, 0.9) AS p90_days, max(lead_time_days) AS max_days
FROM described_order_lines
WHERE lead_time_days IS NOT NULL
GROUP BY ROLLUP (supplier_code)
HAVING count(*) > 0
