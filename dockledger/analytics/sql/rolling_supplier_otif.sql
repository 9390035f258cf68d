WITH windows AS (
    SELECT DISTINCT supplier_code, order_date, count(*) OVER recent AS window_lines,
           (sum(is_otif) OVER recent)::BIGINT AS window_otif
    FROM described_order_lines
    WHERE first_receipt_date IS NOT NULL AND order_date IS NOT NULL
    WINDOW recent AS (
        PARTITION BY supplier_code ORDER BY order_date RANGE INTERVAL 89 DAYS PRECEDING)
)
SELECT *, window_otif / window_lines AS otif_rate,
       window_lines >= 10 AND 100 * window_otif < 45 * window_lines AS needs_review,
       needs_review AND NOT lag(needs_review, 1, false)
           OVER (PARTITION BY supplier_code ORDER BY order_date) AS newly_flagged
FROM windows
