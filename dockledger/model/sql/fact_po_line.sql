SELECT po_number, po_line, supplier_key, item_key, warehouse_key, order_date, promised_date,
       ordered_qty, unit_price, first_receipt_date, last_receipt_date,
       (ordered_qty::DECIMAL(20, 0) * unit_price)::DECIMAL(18, 2) AS order_value,
       ifnull(received_qty, 0) AS received_qty,
       (ifnull(received_qty, 0) * unit_price)::DECIMAL(18, 2) AS received_value,
       (first_receipt_date - order_date)::INT AS lead_time_days,
       ((first_receipt_date <= promised_date) IS TRUE)::INT AS is_on_time,
       ((ifnull(received_qty, 0) >= ordered_qty) IS TRUE)::INT AS is_in_full,
       ((ifnull(received_by_promise_qty, 0) >= ordered_qty) IS TRUE)::INT AS is_otif,
       strftime(order_date, '%Y%m%d')::INT AS order_date_key
FROM silver_purchase_orders
JOIN dim_supplier USING (supplier_code)
JOIN dim_item USING (item_code)
JOIN dim_warehouse USING (warehouse_code)
LEFT JOIN receipt_rollup USING (po_number, po_line)
