WITH listed AS (
    SELECT *, ordered_qty::DECIMAL(18, 0) * unit_price::DECIMAL(20, 2) AS worth,
           (SELECT count(*) FROM silver_suppliers m WHERE m.supplier_code = o.supplier_code) AS s,
           (SELECT count(*) FROM silver_items m WHERE m.item_code = o.item_code) AS i,
           (SELECT count(*) FROM silver_warehouses m WHERE m.warehouse_code = o.warehouse_code) AS w,
           ['unknown', 'known', 'repeated'] AS standings
    FROM silver_purchase_orders o
)
SELECT if(supplier_code IS NULL, 'missing', standings[least(s, 2) + 1]) AS supplier_standing,
       if(item_code IS NULL, 'missing', standings[least(i, 2) + 1]) AS item_standing,
       if(warehouse_code IS NULL, 'missing', standings[least(w, 2) + 1]) AS warehouse_standing,
       count(*) AS order_rows, sum(s * i * w)::BIGINT AS fact_rows,
       sum(worth)::DECIMAL(28, 2) AS order_value,
       sum(s * i * w * worth)::DECIMAL(28, 2) AS fact_order_value
FROM listed GROUP BY ALL
