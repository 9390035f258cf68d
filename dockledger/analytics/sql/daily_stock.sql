-- Each item and warehouse's movements and closing balance on every day with movement.
SELECT item_code, warehouse_code, year_month, movement_date, sum(qty_in)::BIGINT AS day_in,
       sum(qty_out)::BIGINT AS day_out,
       ifnull(sum(qty_in) FILTER (unit_price IS NOT NULL), 0)::BIGINT AS priced_in,
       sum(qty_in::BIGINT * unit_price)::DOUBLE AS paid,
       (sum(day_in - day_out) OVER history)::BIGINT AS balance, row_number() OVER history AS day_no
FROM traceable_movements
GROUP BY item_code, warehouse_code, year_month, movement_date
WINDOW history AS (PARTITION BY item_code, warehouse_code ORDER BY movement_date)
