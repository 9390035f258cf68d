-- The order-line fact with every dimension attribute.
SELECT *
FROM fact_po_line
JOIN dim_supplier USING (supplier_key)
JOIN dim_item USING (item_key)
JOIN dim_warehouse USING (warehouse_key)
LEFT JOIN dim_date ON date_key = order_date_key
