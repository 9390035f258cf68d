WITH levelled AS (
    SELECT * EXCLUDE (level, category), level::INT AS level, if(level = 1, category, NULL) AS kind
    FROM (
        FROM described_stock_months
        UNION ALL BY NAME FROM month_end_balances WHERE month_end = 202603
    ), range(2) levels(level)
    UNION ALL BY NAME SELECT 0 AS level
), marked AS (
    SELECT *, month_end IS NULL AND year_month IS NOT DISTINCT FROM
                  max(year_month) OVER (PARTITION BY level, kind) AS is_last
    FROM levelled
)
SELECT level, kind AS category, (sum(closing_qty) FILTER (is_last))::BIGINT AS closing_stock_qty,
       (sum(closing_value) FILTER (is_last))::DECIMAL(28, 2) AS closing_stock_value,
       (sum(closing_qty) FILTER (month_end NOTNULL))::BIGINT AS carried_stock_qty,
       (sum(closing_value) FILTER (month_end NOTNULL))::DECIMAL(28, 2) AS carried_stock_value
FROM marked
GROUP BY ALL
