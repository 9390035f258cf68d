SELECT trim(po_ref.number, ' ') AS po_number, count(*) AS records,
       (sum(count(*)) OVER ())::BIGINT AS total_records
FROM goods_receipts
WHERE po_number IS NOT NULL
GROUP BY po_number
QUALIFY 200 * records >= total_records
