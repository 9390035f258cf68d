SELECT supplier_code, warehouse_code,
       CASE WHEN DATE '2025-12-31' - promised_date > 90 THEN 'over_90'
            WHEN DATE '2025-12-31' - promised_date > 30 THEN '31-90'
            WHEN DATE '2025-12-31' > promised_date THEN '1-30'
            WHEN promised_date IS NOT NULL THEN 'not_due' ELSE 'no_promise' END AS age_band,
       count(*) AS open_lines, count(*) FILTER (received_qty = 0) AS untouched_lines,
       sum(ordered_qty - received_qty)::BIGINT AS open_qty,
       sum(order_value - received_value)::DECIMAL(28, 2) AS open_value
FROM described_order_lines
WHERE ordered_qty > received_qty
GROUP BY ALL
