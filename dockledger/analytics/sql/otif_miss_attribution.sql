-- Odd steps fit the suppliers and even steps the warehouses.
WITH RECURSIVE lines AS (
    SELECT supplier_code, warehouse_code, 1 - is_otif AS miss, avg(1 - is_otif) OVER () AS rate
    FROM described_order_lines
    WHERE first_receipt_date IS NOT NULL
), sides(kind, code, other, miss, rate) AS (
    SELECT 'supplier', supplier_code, warehouse_code, miss, rate FROM lines
    UNION ALL SELECT 'warehouse', warehouse_code, supplier_code, miss, rate FROM lines
), fitted(step, kind, code, delivered_lines, misses, factor) AS (
    SELECT DISTINCT 0, kind, code, 0::BIGINT, 0::BIGINT, 1::DOUBLE
    FROM sides WHERE kind = 'warehouse'
    UNION ALL
    SELECT step + 1, sides.kind, sides.code, count(*), sum(miss),
           (sum(miss) + 1) / (1 + rate * sum(factor))
    FROM sides JOIN fitted ON fitted.kind <> sides.kind AND fitted.code = sides.other
    WHERE step < 40
    GROUP BY step, sides.kind, sides.code, rate
)
SELECT * EXCLUDE (step) FROM fitted WHERE step >= 39
