SELECT 'silver_items' AS table_name, 'silver' AS layer, count(*) AS row_count FROM silver_items
UNION ALL SELECT 'silver_suppliers', 'silver', count(*) FROM silver_suppliers
UNION ALL SELECT 'silver_warehouses', 'silver', count(*) FROM silver_warehouses
UNION ALL SELECT 'silver_purchase_orders', 'silver', count(*) FROM silver_purchase_orders
UNION ALL SELECT 'silver_goods_receipts', 'silver', count(*) FROM silver_goods_receipts
UNION ALL SELECT 'silver_receipts_quarantine', 'silver', count(*) FROM silver_receipts_quarantine
UNION ALL SELECT 'silver_stock_issues', 'silver', count(*) FROM silver_stock_issues
UNION ALL SELECT 'dim_date', 'gold', count(*) FROM dim_date
UNION ALL SELECT 'dim_item', 'gold', count(*) FROM dim_item
UNION ALL SELECT 'dim_supplier', 'gold', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_warehouse', 'gold', count(*) FROM dim_warehouse
UNION ALL SELECT 'fact_po_line', 'gold', count(*) FROM fact_po_line
UNION ALL SELECT 'fact_inventory_monthly', 'gold', count(*) FROM fact_inventory_monthly
