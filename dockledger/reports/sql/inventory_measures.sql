WITH levelled AS (
    SELECT level::INT AS level, if(level >= 1, warehouse_code, NULL) AS warehouse_code,
           if(level = 2, category, NULL) AS category,
           year_month, qty_in, qty_out, closing_qty, closing_value
    FROM described_stock_months, range(3) levels(level)
    UNION ALL BY NAME SELECT 0 AS level
), marked AS (
    SELECT *, year_month IS NOT DISTINCT FROM
                  max(year_month) OVER (PARTITION BY level, warehouse_code, category) AS is_last
    FROM levelled
)
SELECT level, warehouse_code, category, sum(qty_in)::BIGINT AS qty_received,
       sum(qty_out)::BIGINT AS qty_issued, max(year_month) AS last_month,
       (sum(closing_qty) FILTER (is_last))::BIGINT AS closing_stock_qty,
       (sum(closing_value) FILTER (is_last))::DECIMAL(28, 2) AS closing_stock_value
FROM marked
GROUP BY ALL
