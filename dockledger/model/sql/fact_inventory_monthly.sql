SELECT item_key, warehouse_key, year_month,
       sum(qty_in)::BIGINT AS qty_in, sum(qty_out)::BIGINT AS qty_out,
       (sum(sum(qty_in - qty_out)) OVER history)::BIGINT AS closing_qty,
       (closing_qty * unit_cost)::DECIMAL(18, 2) AS closing_value
FROM movement_ledger JOIN dim_item USING (item_code) JOIN dim_warehouse USING (warehouse_code)
GROUP BY item_key, warehouse_key, year_month, unit_cost
WINDOW history AS (PARTITION BY item_key, warehouse_key ORDER BY year_month NULLS FIRST)
