WITH second_checks(check_name, failures) AS (
    SELECT 'bronze receipts = silver + quarantine', abs(sum(weight))
    FROM (
        SELECT 1 AS weight FROM merged_receipt_copies
        UNION ALL SELECT -1 FROM refreshed_goods_receipts
        UNION ALL
        SELECT -1
        FROM merged_receipt_copies LEFT JOIN purchase_order_upsert USING (po_number, po_line)
        WHERE copy_no > 1 OR qty <= 0 OR change IS NULL
        UNION ALL SELECT 0
    )
    UNION ALL
    SELECT 'duplicate receipt ids in silver', count(*) - count(DISTINCT receipt_id)
    FROM refreshed_goods_receipts
    UNION ALL
    SELECT 'PO lines lost between silver and gold',
           abs(count(*) - (SELECT count(*) FROM fact_po_line_refresh))
    FROM purchase_order_upsert
    UNION ALL
    SELECT 'received value reconciles (paise)',
           100 * abs(sum(qty * unit_price) - (SELECT sum(received_value) FROM fact_po_line_refresh))
    FROM refreshed_goods_receipts JOIN purchase_order_upsert USING (po_number, po_line)
    UNION ALL
    SELECT 'unknown warehouse codes in silver receipts', count(received_at)
    FROM refreshed_goods_receipts
    WHERE received_at <> ALL (SELECT warehouse_code FROM silver_warehouses)
), checks AS (
    SELECT 1 AS load_no, check_name, failures FROM quality_gate
    UNION ALL SELECT 2, check_name, failures::BIGINT FROM second_checks
), assessed AS (
    SELECT *, max(ifnull(failures, 0)) OVER (PARTITION BY load_no) = 0 AS published FROM checks
), seen AS (
    SELECT *, max(load_no) FILTER (published) OVER (ORDER BY load_no) AS visible_load FROM assessed
), sizes(visible_load, visible_po_lines, visible_inventory_rows) AS (
    SELECT 1, count(*), (SELECT count(*) FROM fact_inventory_monthly) FROM fact_po_line
    UNION ALL
    SELECT 2, count(*), (SELECT count(*) FROM fact_inventory_refresh) FROM fact_po_line_refresh
)
SELECT * FROM seen LEFT JOIN sizes USING (visible_load)
