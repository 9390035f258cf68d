WITH totals(check_name, actual, expected) AS (
    SELECT 'codes_conformed', count(*) FILTER (warehouse_code = upper(trim(warehouse_code, ' '))),
           count(warehouse_code)
    FROM silver_goods_receipts
    UNION ALL
    SELECT 'otif_implies_in_full', count(*) FILTER (is_in_full = 1), count(*)
    FROM fact_po_line WHERE is_otif = 1
    UNION ALL
    SELECT 'otif_implies_delivered', count(first_receipt_date), count(*)
    FROM fact_po_line WHERE is_otif = 1
    UNION ALL
    SELECT 'inventory_balances', (SELECT ifnull(sum(closing_qty), 0)::BIGINT FROM stock_on_hand),
           ifnull(sum(qty_in - qty_out), 0)::BIGINT
    FROM fact_inventory_monthly
)
SELECT *, abs(actual - expected) AS failures FROM totals
