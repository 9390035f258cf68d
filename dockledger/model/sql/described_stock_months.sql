-- The inventory fact with every dimension attribute.
SELECT *
FROM fact_inventory_monthly JOIN dim_item USING (item_key) JOIN dim_warehouse USING (warehouse_key)
