WITH suppliers AS (
    SELECT supplier_code, count(*) FILTER (is_in_full > is_otif) AS date_misses,
           count(*) FILTER (is_on_time > is_in_full) AS quantity_misses,
           sum(count(*)) OVER () AS all_lines, sum(sum(is_otif)) OVER () AS all_otif
    FROM described_order_lines
    WHERE first_receipt_date IS NOT NULL
    GROUP BY supplier_code
)
SELECT supplier_code, row_number() OVER queue AS priority, date_misses, quantity_misses,
       100 * date_misses / all_lines AS date_uplift_pts,
       100 * quantity_misses / all_lines AS quantity_uplift_pts,
       100 * (all_otif + sum(date_misses) OVER queue) / all_lines AS otif_pct_after
FROM suppliers
WINDOW queue AS (ORDER BY date_misses DESC, supplier_code)
