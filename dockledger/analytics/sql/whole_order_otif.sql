SELECT po_number, count(*) AS po_lines, count(first_receipt_date) AS delivered_lines,
       count(first_receipt_date) FILTER (is_otif = 1) AS otif_lines,
       otif_lines = po_lines AS is_perfect,
       sum(least(received_qty, ordered_qty)) FILTER (ordered_qty > 0)
           / sum(ordered_qty) FILTER (ordered_qty > 0) AS fill_rate,
       CASE WHEN bool_and(is_in_full = 1)
            THEN (max(last_receipt_date) - min(order_date))::INT END AS cycle_days
FROM fact_po_line
WHERE po_number IS NOT NULL
GROUP BY po_number
