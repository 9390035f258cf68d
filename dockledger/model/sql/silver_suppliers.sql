SELECT upper(trim(supplier_code, ' ')) AS supplier_code,
       trim(supplier_name, ' ') AS supplier_name, trim(country, ' ') AS country
FROM supplier_master
