-- Every number or date text in the CSV extracts that is not well formed.
WITH extracts AS (
    SELECT 'purchase_orders' AS source_table, * FROM purchase_orders
    UNION ALL BY NAME SELECT 'po_updates' AS source_table, * FROM po_updates
    UNION ALL BY NAME SELECT 'stock_issues' AS source_table, * FROM stock_issues
    UNION ALL BY NAME SELECT 'item_master' AS source_table, * FROM item_master
    UNION ALL BY NAME SELECT 'item_updates' AS source_table, * FROM item_updates
)
SELECT source_table, column_name, raw_value, trim(raw_value, ' ') AS text
FROM extracts UNPIVOT (raw_value FOR column_name IN (
    po_line, ordered_qty, issued_qty, order_date, promised_date, issue_date, unit_price, unit_cost))
WHERE NOT CASE
    WHEN column_name LIKE '%date' THEN
        text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND text >= '0001'
        AND try_cast(text AS DATE) IS NOT NULL
    WHEN column_name LIKE 'unit%' THEN
        text SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?' AND try_cast(text AS DECIMAL(12, 2)) IS NOT NULL
    ELSE text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS INT) IS NOT NULL END
