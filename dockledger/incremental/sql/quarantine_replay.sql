SELECT trim(receipt_id, ' ') AS receipt_id, receipt_ts::TIMESTAMP AS receipt_ts,
       receipt_ts::TIMESTAMP::DATE AS receipt_date, upper(trim(warehouse, ' ')) AS warehouse_code,
       po_number, po_line::INT AS po_line, qty::INT AS received_qty, supplier_code, item_code
FROM receipt_verdicts JOIN purchase_order_upsert USING (po_number, po_line)
WHERE verdict = 'unknown_po_line' AND qty > 0
