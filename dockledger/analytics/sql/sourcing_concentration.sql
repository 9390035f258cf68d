WITH shares AS (
    SELECT item_code, supplier_code, sum(order_value) AS paid,
           paid::DOUBLE / (sum(paid) OVER (PARTITION BY item_code))::DOUBLE AS share,
           avg(is_otif) FILTER (first_receipt_date IS NOT NULL) AS otif_rate
    FROM described_order_lines
    WHERE order_value > 0
    GROUP BY item_code, supplier_code
)
SELECT item_code, sum(paid)::DECIMAL(28, 2) AS spend, count(*) AS supplier_count,
       first(supplier_code ORDER BY paid DESC, supplier_code) AS top_supplier,
       max(share) AS top_share, sum(share * share) AS concentration,
       first(otif_rate ORDER BY paid DESC, supplier_code) AS top_otif_rate
FROM shares
GROUP BY item_code
