WITH days AS (
    SELECT *, min(movement_date) FILTER (balance >= 0) OVER (
        PARTITION BY item_code, warehouse_code ORDER BY movement_date DESC) AS recovered_date
    FROM daily_stock
)
SELECT item_code, warehouse_code, min(movement_date) AS start_date, recovered_date,
       (recovered_date - start_date)::INT AS spell_days, min(balance) AS lowest_qty,
       first(movement_date ORDER BY balance, movement_date) AS lowest_date
FROM days
WHERE balance < 0
GROUP BY item_code, warehouse_code, recovered_date
