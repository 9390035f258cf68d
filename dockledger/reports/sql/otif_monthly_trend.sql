WITH months AS (
    SELECT year, month_name, year_month, count(first_receipt_date) AS delivered_lines,
           sum(is_otif) / nullif(delivered_lines, 0) AS otif_rate
    FROM dim_date LEFT JOIN fact_po_line ON order_date = date
    GROUP BY year, month_name, year_month
)
SELECT (row_number() OVER in_time)::INT AS position, year, month_name, delivered_lines, otif_rate,
       lag(otif_rate, 12) OVER in_time AS otif_rate_py,
       100 * (ifnull(otif_rate, 0) - otif_rate_py) AS otif_change_pts
FROM months
WINDOW in_time AS (ORDER BY year_month)
