-- Every raw receipt, with its rank among the copies of its id.
SELECT *, trim(po_ref.number, ' ') AS po_number, po_ref.line AS po_line,
       row_number() OVER (
           PARTITION BY trim(receipt_id, ' ')
           ORDER BY source_file, receipt_id, receipt_ts, warehouse, po_ref.number, po_ref.line, qty
       ) AS copy_no
FROM goods_receipts
