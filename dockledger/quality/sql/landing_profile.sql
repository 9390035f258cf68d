-- Each table gets an all-null row of weight 0, so that an empty table still lists its columns.
WITH flat_receipts AS (
    SELECT * EXCLUDE (po_ref, qty), po_ref.number AS "po_ref.number",
           po_ref.line::VARCHAR AS "po_ref.line", qty::VARCHAR AS qty
    FROM goods_receipts
), cells(source_table, n, column_name, cell) AS (
    SELECT 'item_master', *
    FROM (SELECT 1 AS n, * FROM item_master UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'supplier_master', *
    FROM (SELECT 1 AS n, * FROM supplier_master UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'warehouse_master', *
    FROM (SELECT 1 AS n, * FROM warehouse_master UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'purchase_orders', *
    FROM (SELECT 1 AS n, * FROM purchase_orders UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'stock_issues', *
    FROM (SELECT 1 AS n, * FROM stock_issues UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'goods_receipts', *
    FROM (SELECT 1 AS n, * FROM flat_receipts UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (n))))
)
SELECT source_table, column_name, sum(n)::BIGINT AS row_count,
       row_count - count(cell) AS null_count,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
       count(DISTINCT cell) AS distinct_raw,
       count(DISTINCT upper(trim(cell, ' '))) AS distinct_conformed,
       max(length(cell))::INT AS max_length
FROM cells
GROUP BY source_table, column_name
