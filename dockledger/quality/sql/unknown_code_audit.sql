WITH uses(source_table, code_kind, spelling) AS (
    SELECT 'purchase_orders', 'item', item_code FROM purchase_orders
    UNION ALL SELECT 'purchase_orders', 'supplier', supplier_code FROM purchase_orders
    UNION ALL SELECT 'purchase_orders', 'warehouse', warehouse_code FROM purchase_orders
    UNION ALL SELECT 'po_updates', 'item', item_code FROM po_updates
    UNION ALL SELECT 'po_updates', 'supplier', supplier_code FROM po_updates
    UNION ALL SELECT 'po_updates', 'warehouse', warehouse_code FROM po_updates
    UNION ALL SELECT 'stock_issues', 'item', item_code FROM stock_issues
    UNION ALL SELECT 'stock_issues', 'warehouse', warehouse_code FROM stock_issues
    UNION ALL SELECT 'goods_receipts', 'warehouse', warehouse FROM goods_receipts
), known(code_kind, code) AS (
    SELECT 'item', item_code FROM silver_items
    UNION ALL SELECT 'supplier', supplier_code FROM silver_suppliers
    UNION ALL SELECT 'warehouse', warehouse_code FROM silver_warehouses
)
SELECT source_table, code_kind, code, count(*) AS row_count, count(DISTINCT spelling) AS spellings
FROM (SELECT *, upper(trim(spelling, ' ')) AS code FROM uses)
ANTI JOIN known USING (code_kind, code)
GROUP BY ALL
