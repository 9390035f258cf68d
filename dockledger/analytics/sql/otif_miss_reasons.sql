SELECT supplier_code,
       CASE WHEN is_otif = 1 THEN 'otif'
            WHEN promised_date IS NULL OR ordered_qty IS NULL THEN 'no_terms'
            ELSE ['late_and_short', 'late', 'short', 'late_balance']
                 [1 + 2 * is_on_time + is_in_full]
       END AS outcome,
       count(*) AS po_lines, sum(order_value)::DECIMAL(28, 2) AS order_value,
       count(*) / sum(count(*)) OVER (PARTITION BY supplier_code) AS line_share
FROM described_order_lines
WHERE first_receipt_date IS NOT NULL
GROUP BY supplier_code, outcome
