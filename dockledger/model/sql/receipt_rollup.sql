SELECT po_number, po_line, sum(received_qty)::BIGINT AS received_qty,
       coalesce(sum(received_qty) FILTER (receipt_date <= promised_date), 0)::BIGINT
           AS received_by_promise_qty,
       min(receipt_date) AS first_receipt_date, max(receipt_date) AS last_receipt_date
FROM silver_goods_receipts JOIN silver_purchase_orders USING (po_number, po_line)
GROUP BY ALL
