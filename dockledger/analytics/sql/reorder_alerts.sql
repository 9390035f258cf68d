WITH balances AS (
    SELECT item_code, warehouse_code, sum(day_in - day_out)::BIGINT AS on_hand,
           list(day_out) FILTER (DATE '2025-12-31' - movement_date < 90) AS busy_days
    FROM daily_stock
    WHERE movement_date <= DATE '2025-12-31'
    GROUP BY item_code, warehouse_code
), lead_times AS (
    SELECT item_code, avg(lead_time_days) AS lead_days
    FROM described_order_lines
    WHERE lead_time_days >= 0
    GROUP BY item_code
)
SELECT item_code, warehouse_code, on_hand, list_sum(busy_days) / 90 AS daily_demand, lead_days,
       daily_demand * lead_days
           + 1.65 * list_stddev_pop(list_resize(busy_days, 90, 0)) * sqrt(lead_days)
           AS reorder_point,
       on_hand < reorder_point AS needs_order
FROM balances JOIN lead_times USING (item_code)
WHERE daily_demand > 0
