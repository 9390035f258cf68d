WITH images AS (
    SELECT *, json_array(supplier_code, item_code, warehouse_code, order_date, promised_date,
                         ordered_qty, unit_price) AS terms
    FROM (FROM silver_purchase_orders UNION ALL BY NAME FROM usable_order_updates)
    WHERE po_number IS NOT NULL AND po_line IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY po_number, po_line, extracted_at
        ORDER BY supplier_code, item_code, warehouse_code, order_date, promised_date, ordered_qty,
                 unit_price)
), changes AS (
    FROM images
    QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY po_number, po_line ORDER BY extracted_at NULLS FIRST)
)
SELECT po_number, po_line, (row_number() OVER in_time)::INT AS version, supplier_code, item_code,
       warehouse_code, order_date, promised_date, ordered_qty, unit_price,
       extracted_at AS valid_from, lead(extracted_at) OVER in_time AS valid_to,
       (promised_date - first_value(promised_date) OVER in_time)::INT AS promise_moved_days
FROM changes
WINDOW in_time AS (PARTITION BY po_number, po_line ORDER BY extracted_at NULLS FIRST)
