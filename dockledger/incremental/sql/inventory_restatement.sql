WITH movements(item_code, warehouse_code, day, qty_in, qty_out) AS (
    SELECT item_code, receipts.warehouse_code, receipt_date, received_qty, 0
    FROM receipt_files_merge receipts JOIN silver_purchase_orders USING (po_number, po_line)
    UNION ALL SELECT item_code, warehouse_code, issue_date, 0, issued_qty FROM silver_stock_issues
), rebuilt AS (
    SELECT item_key, warehouse_key, strftime(day, '%Y%m')::INT AS year_month,
           sum(qty_in)::BIGINT AS qty_in,
           (sum(sum(qty_in - qty_out)) OVER history)::BIGINT AS closing_qty,
           (closing_qty * unit_cost)::DECIMAL(18, 2) AS closing_value
    FROM movements JOIN dim_item USING (item_code) JOIN dim_warehouse USING (warehouse_code)
    GROUP BY item_key, warehouse_key, year_month, unit_cost
    WINDOW history AS (PARTITION BY item_key, warehouse_key ORDER BY year_month NULLS FIRST)
)
SELECT rebuilt.item_key, rebuilt.warehouse_key, rebuilt.year_month,
       if(stored.item_key IS NULL, 'inserted', 'restated') AS change, stored.qty_in AS old_qty_in,
       rebuilt.qty_in, stored.closing_qty AS old_closing_qty, rebuilt.closing_qty,
       rebuilt.closing_value
FROM rebuilt LEFT JOIN fact_inventory_monthly stored
    ON stored.item_key = rebuilt.item_key AND stored.warehouse_key = rebuilt.warehouse_key
    AND stored.year_month IS NOT DISTINCT FROM rebuilt.year_month
WHERE stored.closing_qty IS DISTINCT FROM rebuilt.closing_qty
