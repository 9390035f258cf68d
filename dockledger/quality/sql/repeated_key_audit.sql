WITH keyed(source_table, key_text, po_line, content) AS (
    SELECT 'item_master', item_code, NULL::INT, to_json(t) FROM silver_items t
    UNION ALL SELECT 'supplier_master', supplier_code, NULL, to_json(t) FROM silver_suppliers t
    UNION ALL SELECT 'warehouse_master', warehouse_code, NULL, to_json(t) FROM silver_warehouses t
    UNION ALL
    SELECT 'purchase_orders', po_number, po_line, to_json(t)
    FROM silver_purchase_orders t WHERE po_line IS NOT NULL
    UNION ALL
    SELECT 'goods_receipts', trim(receipt_id, ' '), NULL, json_array(
        receipt_ts, upper(trim(warehouse, ' ')), trim(po_ref.number, ' '), po_ref.line, qty)
    FROM goods_receipts
)
SELECT source_table, key_text, po_line, count(*) AS copies, count(DISTINCT content) AS versions,
       versions > 1 AS conflicting
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY source_table, key_text, po_line
HAVING copies > 1
