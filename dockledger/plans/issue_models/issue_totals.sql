-- How often and how much each item was issued at each warehouse.
SELECT item_code, warehouse_code, count(*) AS issue_count, sum(issued_qty) AS issued_qty
FROM silver_stock_issues
GROUP BY item_code, warehouse_code
