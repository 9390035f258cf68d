WITH month_ends AS (
    SELECT year_month, max(date) AS month_end FROM dim_date WHERE year <= 2025 GROUP BY year_month
), received AS (
    SELECT po_number, po_line, year_month, sum(received_qty) AS qty
    FROM silver_goods_receipts JOIN month_ends ON receipt_date <= month_end
    GROUP BY ALL
), standing AS (
    SELECT *, (ordered_qty - ifnull(qty, 0))::BIGINT AS owed
    FROM silver_purchase_orders JOIN month_ends ON order_date <= month_end
    LEFT JOIN received USING (po_number, po_line, year_month)
)
SELECT year_month, warehouse_code, count(*) AS open_lines,
       count(*) FILTER (promised_date < month_end) AS overdue_lines, sum(owed)::BIGINT AS open_qty,
       sum(owed * unit_price)::DECIMAL(28, 2) AS open_value
FROM standing
WHERE owed > 0
GROUP BY ALL
