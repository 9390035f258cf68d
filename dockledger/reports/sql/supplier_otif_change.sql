WITH periods(reported, is_prior, first_day, last_day) AS (
    VALUES (2024, false, DATE '2024-01-01', DATE '2024-12-31'),
           (2025, false, DATE '2025-01-01', DATE '2025-12-31'),
           (2025, true, DATE '2024-01-01', DATE '2024-12-31'),
           (2026, false, DATE '2026-01-01', DATE '2026-03-31'),
           (2026, true, DATE '2025-01-01', DATE '2025-03-31')
), rates AS (
    SELECT supplier_code, reported, is_prior,
           sum(is_otif) / nullif(count(first_receipt_date), 0) AS rate
    FROM described_order_lines JOIN periods ON order_date BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT supplier_code, reported AS year, max(rate) FILTER (NOT is_prior) AS otif_rate,
       max(rate) FILTER (is_prior) AS otif_rate_py,
       100 * (ifnull(otif_rate, 0) - otif_rate_py) AS otif_change_pts
FROM rates
WHERE rate IS NOT NULL
GROUP BY supplier_code, reported
