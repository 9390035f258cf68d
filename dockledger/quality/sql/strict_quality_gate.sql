WITH counted(check_name, rows_checked, sound) AS (
    SELECT 'item_key', count(*), count(DISTINCT item_code) FROM silver_items
    UNION ALL SELECT 'supplier_key', count(*), count(DISTINCT supplier_code) FROM silver_suppliers
    UNION ALL
    SELECT 'warehouse_key', count(*), count(DISTINCT warehouse_code) FROM silver_warehouses
    UNION ALL
    SELECT 'order_key', count(*), count(DISTINCT po_line || '/' || po_number)
    FROM silver_purchase_orders
    UNION ALL
    SELECT 'order_codes', count(*), count(*) FILTER (
        supplier_code IN (SELECT supplier_code FROM silver_suppliers)
        AND item_code IN (SELECT item_code FROM silver_items)
        AND warehouse_code IN (SELECT warehouse_code FROM silver_warehouses))
    FROM silver_purchase_orders
    UNION ALL
    SELECT 'issue_codes', count(*), count(*) FILTER (
        item_code IN (SELECT item_code FROM silver_items)
        AND warehouse_code IN (SELECT warehouse_code FROM silver_warehouses))
    FROM silver_stock_issues
    UNION ALL
    SELECT 'receipt_codes', count(*),
           count(*) FILTER (warehouse_code IN (SELECT warehouse_code FROM silver_warehouses))
    FROM silver_goods_receipts
    UNION ALL SELECT 'movement_dates', count(*), count(movement_date) FROM movement_ledger
)
SELECT check_name, rows_checked, rows_checked - sound AS failures, failures = 0 AS passed
FROM counted
