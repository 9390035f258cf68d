WITH rated AS (
    SELECT supplier_code, count(*) AS delivered_lines,
           ((2000 * sum(is_otif) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(5, 1) AS otif_pct
    FROM described_order_lines
    WHERE first_receipt_date IS NOT NULL
    GROUP BY supplier_code
)
SELECT 'worst' AS side, (row_number() OVER (ORDER BY otif_pct, supplier_code))::INT AS position, *
FROM rated
QUALIFY position <= 3
UNION ALL
SELECT 'best', (row_number() OVER (ORDER BY otif_pct DESC, supplier_code))::INT AS position, *
FROM rated
QUALIFY position <= 3
