SELECT po_number, po_line,
       CASE WHEN po_number IS NULL THEN 'no_reference'
            WHEN po_number IN (SELECT po_number FROM silver_purchase_orders) THEN 'unknown_line'
            ELSE 'unknown_order' END AS cause,
       count(*) AS records, count(DISTINCT trim(receipt_id, ' ')) AS receipt_ids,
       sum(qty)::BIGINT AS qty, min(source_file) AS first_file, max(source_file) AS last_file
FROM receipt_copies ANTI JOIN silver_purchase_orders USING (po_number, po_line)
GROUP BY po_number, po_line
