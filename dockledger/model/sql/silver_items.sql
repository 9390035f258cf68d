SELECT upper(trim(item_code, ' ')) AS item_code, trim(item_name, ' ') AS item_name,
       trim(category, ' ') AS category, upper(trim(uom, ' ')) AS uom,
       unit_cost::DECIMAL(12, 2) AS unit_cost
FROM item_master
