-- The same per warehouse. An item has one row per warehouse, so a plain count finds the items.
SELECT warehouse_code, count(item_code) AS item_count, sum(issue_count) AS issue_count,
       sum(issued_qty) AS issued_qty
FROM issue_totals
GROUP BY warehouse_code
