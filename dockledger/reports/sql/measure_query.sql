WITH this_year AS (
    SELECT category, region, count(*) AS po_lines, count(first_receipt_date) AS delivered_lines,
           sum(order_value) AS order_value, sum(is_otif) / nullif(delivered_lines, 0) AS otif_rate
    FROM described_order_lines
    WHERE country = 'Veldara' AND fiscal_year = 2026
    GROUP BY category, region
), last_year AS (
    SELECT category, region, sum(is_otif) / nullif(count(first_receipt_date), 0) AS otif_rate_py
    FROM described_order_lines
    WHERE country = 'Veldara' AND order_date BETWEEN '2024-04-01' AND '2025-03-31'
    GROUP BY category, region
), stock AS (
    SELECT category, region, sum(qty_in) AS qty_received, sum(qty_out) AS qty_issued,
           sum(closing_qty) FILTER (is_last) AS closing_stock_qty,
           sum(closing_value) FILTER (is_last) AS closing_stock_value
    FROM (
        SELECT *, year_month IS NOT DISTINCT FROM
                      max(year_month) OVER (PARTITION BY category, region) AS is_last
        FROM described_stock_months
    )
    GROUP BY category, region
)
SELECT category, region, ifnull(max(po_lines), 0) AS po_lines,
       ifnull(max(delivered_lines), 0) AS delivered_lines,
       max(order_value)::DECIMAL(28, 2) AS order_value, max(otif_rate) AS otif_rate,
       max(otif_rate_py) AS otif_rate_py, max(qty_received)::BIGINT AS qty_received,
       max(qty_issued)::BIGINT AS qty_issued, max(closing_stock_qty)::BIGINT AS closing_stock_qty,
       max(closing_stock_value)::DECIMAL(28, 2) AS closing_stock_value
FROM (FROM this_year UNION ALL BY NAME FROM last_year UNION ALL BY NAME FROM stock)
GROUP BY category, region
