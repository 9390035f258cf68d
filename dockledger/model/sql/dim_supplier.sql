SELECT row_number() OVER (ORDER BY supplier_code, supplier_name, country) AS supplier_key, *
FROM silver_suppliers
