SELECT item_code, receipts.warehouse_code, receipt_date AS movement_date,
       strftime(receipt_date, '%Y%m')::INT AS year_month, received_qty AS qty_in, 0 AS qty_out,
       unit_price
FROM silver_goods_receipts receipts JOIN silver_purchase_orders USING (po_number, po_line)
UNION ALL
SELECT item_code, warehouse_code, issue_date, strftime(issue_date, '%Y%m')::INT, 0, issued_qty, NULL
FROM silver_stock_issues
