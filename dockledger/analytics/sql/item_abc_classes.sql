WITH consumed AS (
    SELECT item_key, item_code, sum(issued_qty)::BIGINT AS issued_qty,
           sum(issued_qty::BIGINT * unit_cost)::DECIMAL(28, 2) AS consumption_value
    FROM dim_item JOIN silver_stock_issues USING (item_code)
    GROUP BY item_key, item_code
), ranked AS (
    SELECT *, row_number() OVER by_value AS value_rank,
           sum(consumption_value) OVER by_value AS running, sum(consumption_value) OVER () AS total
    FROM consumed
    WHERE consumption_value > 0
    WINDOW by_value AS (ORDER BY consumption_value DESC, item_key)
)
SELECT * EXCLUDE (running, total), running::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (running - consumption_value) < 80 * total THEN 'A'
            WHEN 100 * (running - consumption_value) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
