WITH lots AS (
    SELECT item_code, warehouse_code, unit_price, sum(qty_in) OVER (
               PARTITION BY item_code, warehouse_code ORDER BY movement_date, unit_price
               ROWS UNBOUNDED PRECEDING) AS lot_end,
           lot_end - qty_in AS lot_start
    FROM traceable_movements
    WHERE qty_in > 0
), months AS (
    SELECT item_code, warehouse_code, year_month, sum(qty_out)::BIGINT AS issued_qty,
           sum(issued_qty) OVER (PARTITION BY item_code, warehouse_code ORDER BY year_month)
               AS month_end,
           month_end - issued_qty AS month_start
    FROM traceable_movements
    WHERE qty_out > 0
    GROUP BY item_code, warehouse_code, year_month
), draws AS (
    SELECT months.*, unit_price, if(lot_end IS NULL, 0,
           least(lot_end, month_end) - greatest(lot_start, month_start))::BIGINT AS units
    FROM months LEFT JOIN lots
        ON lots.item_code = months.item_code AND lots.warehouse_code = months.warehouse_code
        AND lot_start < month_end AND month_start < lot_end
)
SELECT item_code, warehouse_code, year_month, issued_qty,
       (issued_qty - sum(units))::BIGINT AS uncovered_qty,
       ifnull(sum(units) FILTER (unit_price IS NULL), 0)::BIGINT AS unpriced_qty,
       ifnull(sum(units * unit_price), 0)::DECIMAL(28, 2) AS issue_cost
FROM draws
GROUP BY item_code, warehouse_code, year_month, issued_qty
