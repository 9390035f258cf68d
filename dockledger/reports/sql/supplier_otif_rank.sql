SELECT fiscal_year, supplier_code, count(first_receipt_date) AS delivered_lines,
       sum(is_otif) / nullif(delivered_lines, 0) AS otif_rate,
       (dense_rank() OVER (PARTITION BY fiscal_year ORDER BY ifnull(otif_rate, 0)))::INT
           AS otif_rank
FROM (SELECT DISTINCT fiscal_year FROM dim_date)
CROSS JOIN (SELECT DISTINCT supplier_code FROM dim_supplier WHERE supplier_code IS NOT NULL)
LEFT JOIN described_order_lines USING (fiscal_year, supplier_code)
GROUP BY fiscal_year, supplier_code
