SELECT trim(po_number, ' ') AS po_number, po_line::INT AS po_line,
       upper(trim(COLUMNS('.*_code'), ' ')), COLUMNS('.*_date')::DATE,
       ordered_qty::INT AS ordered_qty, unit_price::DECIMAL(12, 2) AS unit_price
FROM purchase_orders
