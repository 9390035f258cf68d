SELECT warehouse_name, category, sum(closing_qty)::BIGINT AS closing_qty,
       sum(closing_value)::DECIMAL(28, 2) AS closing_value
FROM stock_on_hand JOIN dim_item USING (item_key) JOIN dim_warehouse USING (warehouse_key)
GROUP BY ALL
