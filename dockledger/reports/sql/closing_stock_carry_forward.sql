SELECT month_end AS year_month, warehouse_code, category, count(*) AS stocked_pairs,
       count(*) FILTER (balances.year_month IS DISTINCT FROM month_end) AS idle_pairs,
       sum(closing_qty)::BIGINT AS closing_qty, sum(closing_value)::DECIMAL(28, 2) AS closing_value
FROM month_end_balances balances
GROUP BY month_end, warehouse_code, category
