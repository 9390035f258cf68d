WITH yearly AS (
    SELECT item_key, warehouse_key,
           ifnull(sum(qty_out) FILTER (year_month = month_end), 0)::BIGINT AS qty_issued,
           sum(closing_qty) / 12 AS avg_stock_qty,
           max(closing_qty) FILTER (month_end = 202512) AS closing_qty
    FROM month_end_balances
    WHERE month_end BETWEEN 202501 AND 202512
    GROUP BY item_key, warehouse_key
)
SELECT *, CASE WHEN avg_stock_qty > 0 THEN qty_issued / avg_stock_qty END AS turns,
       CASE WHEN closing_qty > 0 AND qty_issued > 0
            THEN 365 * closing_qty / qty_issued END AS days_of_cover,
       closing_qty > 0 AND qty_issued = 0 AS is_dead_stock
FROM yearly
