SELECT po_number, po_line, supplier_code, item_code, unit_price, item_lines,
       usual::DOUBLE AS median_price, unit_price::DOUBLE / usual::DOUBLE AS price_ratio
FROM silver_purchase_orders JOIN (
    SELECT item_code, count(*) AS item_lines, median(unit_price::DECIMAL(18, 3)) AS usual
    FROM silver_purchase_orders
    WHERE unit_price > 0
    GROUP BY item_code
) USING (item_code)
WHERE item_lines >= 5 AND unit_price > 0 AND (unit_price > 3 * usual OR 3 * unit_price < usual)
