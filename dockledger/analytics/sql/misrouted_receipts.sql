SELECT o.warehouse_code AS ordered_warehouse, r.warehouse_code AS received_warehouse,
       count(*) AS receipts, count(DISTINCT (po_number, po_line)) AS po_lines,
       sum(received_qty)::BIGINT AS received_qty,
       sum(received_qty::BIGINT * unit_price)::DECIMAL(28, 2) AS received_value,
       sum(received_qty) / sum(sum(received_qty)) OVER (PARTITION BY o.warehouse_code) AS qty_share
FROM silver_goods_receipts r JOIN silver_purchase_orders o USING (po_number, po_line)
WHERE o.warehouse_code IS NOT NULL AND r.warehouse_code IS NOT NULL
GROUP BY o.warehouse_code, r.warehouse_code
QUALIFY ordered_warehouse <> received_warehouse
