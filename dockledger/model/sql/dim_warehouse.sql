SELECT row_number() OVER (ORDER BY warehouse_code, warehouse_name, region) AS warehouse_key, *
FROM silver_warehouses
