SELECT categories.category, suppliers.supplier_code, count(first_receipt_date) AS delivered_lines,
       sum(is_otif) / nullif(delivered_lines, 0) AS otif_rate,
       (dense_rank() OVER (PARTITION BY categories.category ORDER BY ifnull(otif_rate, 0)))::INT
           AS otif_rank
FROM (SELECT DISTINCT category FROM dim_item) categories
CROSS JOIN (SELECT DISTINCT supplier_code FROM dim_supplier WHERE supplier_code NOTNULL) suppliers
LEFT JOIN described_order_lines lines
    ON lines.supplier_code = suppliers.supplier_code
    AND lines.category IS NOT DISTINCT FROM categories.category
GROUP BY categories.category, suppliers.supplier_code
QUALIFY count(is_otif) > 0
