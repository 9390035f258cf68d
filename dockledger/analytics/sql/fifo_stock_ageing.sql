-- What is on hand is made up of the newest lots.
WITH lots AS (
    SELECT *, DATE '2025-12-31' - movement_date AS age,
           least(day_in, day_in + sum(day_in - day_out) OVER pair
                         - sum(day_in) OVER (pair ORDER BY movement_date DESC)) AS remaining
    FROM daily_stock
    WHERE movement_date <= DATE '2025-12-31'
    WINDOW pair AS (PARTITION BY item_code, warehouse_code)
)
SELECT item_code, warehouse_code,
       CASE WHEN age > 365 THEN 'over_365' WHEN age > 180 THEN '181-365'
            WHEN age > 90 THEN '91-180' WHEN age > 30 THEN '31-90' ELSE '0-30' END AS age_band,
       sum(remaining)::BIGINT AS remaining_qty, min(movement_date) AS oldest_date
FROM lots
WHERE remaining > 0
GROUP BY ALL
