-- Old and newly landed raw receipts, with their rank among the copies of an id.
WITH records AS (
    SELECT false AS is_new, source_file, receipt_id, receipt_ts, warehouse,
           po_ref.number AS po_ref_number, po_ref.line AS po_line, qty
    FROM goods_receipts
    UNION ALL
    SELECT true, * EXCLUDE (position) FROM json_ingest
)
SELECT *, trim(po_ref_number, ' ') AS po_number,
       row_number() OVER (
           PARTITION BY trim(receipt_id, ' ')
           ORDER BY is_new, source_file, receipt_id, receipt_ts, warehouse, po_ref_number, po_line,
                    qty
       ) AS copy_no
FROM records
