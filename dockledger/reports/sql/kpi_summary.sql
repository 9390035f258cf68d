WITH figures(metric, label, value) AS (
    SELECT 'closing_stock_value', 'all', sum(closing_value) FROM stock_on_hand
    UNION ALL SELECT 'otif_pct', 'all', otif_pct FROM delivery_rates
    UNION ALL SELECT 'on_time_pct', 'all', on_time_pct FROM delivery_rates
    UNION ALL SELECT 'in_full_pct', 'all', in_full_pct FROM delivery_rates
    UNION ALL SELECT 'median_lead_time_days', 'all', median_lead_time_days::DECIMAL(28, 2)
              FROM delivery_rates
    UNION ALL SELECT 'worst_suppliers_otif', supplier_code, otif_pct
              FROM best_and_worst_suppliers WHERE side = 'worst'
    UNION ALL SELECT 'quarantined_receipts', reason, receipts FROM quarantine_summary
    UNION ALL SELECT 'rows', 'bronze_goods_receipts', count(*) FROM goods_receipts
    UNION ALL SELECT 'rows', 'silver_goods_receipts', count(*) FROM silver_goods_receipts
    UNION ALL SELECT 'rows', 'fact_po_line', count(*) FROM fact_po_line
    UNION ALL SELECT 'rows', 'fact_inventory_monthly', count(*) FROM fact_inventory_monthly
)
SELECT metric, label, value::DECIMAL(28, 2) AS value FROM figures
