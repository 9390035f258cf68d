-- Every raw receipt once, with what becomes of it.
SELECT receipt_copies.*,
       CASE WHEN copy_no > 1 THEN 'duplicate_receipt_id'
            WHEN qty <= 0 THEN 'non_positive_qty'
            WHEN known.po_line IS NULL THEN 'unknown_po_line'
            WHEN qty IS NULL THEN 'other' ELSE 'accepted' END AS verdict
FROM receipt_copies
LEFT JOIN (SELECT DISTINCT po_number, po_line FROM silver_purchase_orders) known
    USING (po_number, po_line)
