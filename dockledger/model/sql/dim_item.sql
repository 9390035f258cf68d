SELECT row_number() OVER (ORDER BY item_code, item_name, category, uom, unit_cost) AS item_key, *
FROM silver_items
