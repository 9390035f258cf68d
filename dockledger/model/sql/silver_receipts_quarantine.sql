SELECT receipt_id, receipt_ts, po_ref.number AS po_number, qty,
       CASE WHEN copy_no > 1 THEN 'duplicate_receipt_id'
            WHEN qty <= 0 THEN 'non_positive_qty'
            WHEN orders.po_line IS NULL THEN 'unknown_po_line' END AS reason
FROM receipt_copies LEFT JOIN silver_purchase_orders orders USING (po_number, po_line)
WHERE reason IS NOT NULL
