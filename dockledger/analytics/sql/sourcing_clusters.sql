WITH RECURSIVE offers AS (
    SELECT DISTINCT supplier_code, item_code
    FROM silver_purchase_orders
    WHERE supplier_code IS NOT NULL AND item_code IS NOT NULL
), rivals AS (
    SELECT DISTINCT a.supplier_code, b.supplier_code AS rival
    FROM offers a JOIN offers b USING (item_code)
), reached(supplier_code, origin) AS (
    SELECT supplier_code, supplier_code FROM offers
    UNION
    SELECT rival, origin FROM reached JOIN rivals USING (supplier_code) WHERE origin < rival
), members AS (
    SELECT supplier_code, min(origin) AS cluster_id FROM reached GROUP BY supplier_code
)
SELECT *
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT supplier_code) AS cluster_suppliers,
           count(DISTINCT item_code) AS cluster_items
    FROM members JOIN offers USING (supplier_code)
    GROUP BY cluster_id
) USING (cluster_id)
