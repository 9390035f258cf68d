SELECT item_key, warehouse_key, year_month, qty_in, qty_out,
       (sum(qty_in - qty_out) OVER history)::BIGINT AS closing_qty,
       (closing_qty * unit_cost)::DECIMAL(18, 2) AS closing_value
FROM monthly_movements
JOIN dim_item_merge USING (item_code)
JOIN dim_warehouse USING (warehouse_code)
WINDOW history AS (PARTITION BY item_key, warehouse_key ORDER BY year_month NULLS FIRST)
