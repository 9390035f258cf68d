WITH totals AS (
    SELECT supplier_code, category, order_date_key // 100 AS year_month, count(*) AS po_lines,
           sum(received_value)::DECIMAL(28, 2) AS received_value,
           sum(received_qty * unit_cost)::DECIMAL(28, 2) AS standard_value
    FROM described_order_lines
    WHERE received_qty > 0 AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
    GROUP BY ALL
)
SELECT *, (received_value - standard_value)::DECIMAL(28, 2) AS variance,
       variance::DOUBLE / nullif(standard_value, 0)::DOUBLE AS variance_rate
FROM totals
