WITH RECURSIVE walk(item_code, warehouse_code, day_no, year_month, balance, cost) AS (
    SELECT DISTINCT item_code, warehouse_code, 0::BIGINT, 0, 0::BIGINT, NULL::DOUBLE
    FROM daily_stock
    UNION ALL
    SELECT today.item_code, today.warehouse_code, today.day_no, today.year_month, today.balance,
           CASE WHEN priced_in = 0 THEN cost
                WHEN cost IS NULL OR walk.balance <= 0 THEN paid / priced_in
                ELSE (walk.balance * cost + paid) / (walk.balance + priced_in) END
    FROM walk JOIN daily_stock today
        ON today.item_code = walk.item_code AND today.warehouse_code = walk.warehouse_code
        AND today.day_no = walk.day_no + 1
)
SELECT DISTINCT ON (item_code, warehouse_code, year_month) item_code, warehouse_code, year_month,
       balance AS closing_qty, cost AS average_cost, balance * cost AS closing_value
FROM walk
WHERE day_no > 0
ORDER BY day_no DESC
