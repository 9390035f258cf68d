SELECT month_name, count(first_receipt_date) AS delivered_lines,
       sum(is_otif) / nullif(delivered_lines, 0) AS otif_rate,
       avg(lead_time_days) AS avg_lead_time_days
FROM described_order_lines
WHERE month IS NOT NULL
GROUP BY month, month_name
ORDER BY month
