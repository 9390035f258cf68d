SELECT warehouse_code, count(DISTINCT item_code) AS item_count, count(*) AS issue_count,
       sum(issued_qty)::BIGINT AS issued_qty
FROM silver_stock_issues
GROUP BY warehouse_code
