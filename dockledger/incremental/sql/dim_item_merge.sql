WITH cleaned AS (
    SELECT upper(trim(item_code, ' ')) AS item_code, trim(item_name, ' ') AS item_name,
           trim(category, ' ') AS category, upper(trim(uom, ' ')) AS uom,
           unit_cost::DECIMAL(12, 2) AS unit_cost, extracted_at
    FROM item_updates
), winners AS (
    SELECT DISTINCT ON (item_code) * EXCLUDE (extracted_at)
    FROM cleaned
    WHERE item_code IS NOT NULL
    ORDER BY extracted_at DESC, item_name, category, uom, unit_cost
)
SELECT *, unit_cost AS previous_cost, 'kept' AS change
FROM dim_item ANTI JOIN winners USING (item_code)
UNION ALL
SELECT item_key, w.*, d.unit_cost,
       if(json_array(w.item_name, w.category, w.uom, w.unit_cost)
          = json_array(d.item_name, d.category, d.uom, d.unit_cost), 'kept', 'updated')
FROM dim_item d JOIN winners w ON d.item_code = w.item_code
UNION ALL
SELECT (SELECT count(*) FROM dim_item) + row_number() OVER (ORDER BY item_code), *, NULL, 'inserted'
FROM winners ANTI JOIN dim_item USING (item_code)
