-- The accepted receipts once both the order updates and the new files count.
SELECT trim(receipt_id, ' ') AS receipt_id, receipt_ts::TIMESTAMP::DATE AS receipt_date,
       upper(trim(warehouse, ' ')) AS received_at, po_number, po_line::INT AS po_line, qty
FROM merged_receipt_copies JOIN purchase_order_upsert USING (po_number, po_line)
WHERE copy_no = 1 AND qty > 0
