SELECT trim(receipt_id, ' ') AS receipt_id, receipt_ts::TIMESTAMP AS receipt_ts,
       receipt_ts::TIMESTAMP::DATE AS receipt_date, upper(trim(warehouse, ' ')) AS warehouse_code,
       po_number, po_line::INT AS po_line, qty::INT AS received_qty, is_new
FROM merged_receipt_copies JOIN silver_purchase_orders USING (po_number, po_line)
WHERE copy_no = 1 AND qty > 0
