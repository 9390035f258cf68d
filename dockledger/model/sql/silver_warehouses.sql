SELECT upper(trim(warehouse_code, ' ')) AS warehouse_code,
       trim(warehouse_name, ' ') AS warehouse_name, trim(region, ' ') AS region
FROM warehouse_master
