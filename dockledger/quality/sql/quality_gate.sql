WITH raw AS (SELECT count(*) AS raw_rows FROM goods_receipts),
rejected AS (SELECT count(*) AS rejected_rows FROM silver_receipts_quarantine),
ordered AS (SELECT count(*) AS order_rows FROM silver_purchase_orders),
modelled AS (SELECT count(*) AS fact_rows, sum(received_value) AS fact_value FROM fact_po_line),
sites AS (SELECT ifnull(list(warehouse_code), []) AS codes FROM silver_warehouses),
kept AS (
    SELECT count(*) AS kept_rows, count(DISTINCT receipt_id) AS kept_ids,
           count(*) FILTER (NOT list_contains(codes, warehouse_code)
                            AND list_count(codes) = len(codes)) AS strays
    FROM silver_goods_receipts, sites
), priced AS (
    SELECT sum(received_qty::BIGINT * unit_price) AS receipt_value
    FROM silver_goods_receipts JOIN silver_purchase_orders USING (po_number, po_line)
), gaps AS (
    SELECT unnest(map_entries(MAP {
        'bronze receipts = silver + quarantine': raw_rows - kept_rows - rejected_rows,
        'duplicate receipt ids in silver': kept_rows - kept_ids,
        'PO lines lost between silver and gold': order_rows - fact_rows,
        'received value reconciles (paise)': (100 * (fact_value - receipt_value))::BIGINT,
        'unknown warehouse codes in silver receipts': strays
    })) AS gap
    FROM raw, rejected, ordered, modelled, kept, priced
)
SELECT gap.key AS check_name, abs(gap.value) AS failures, ifnull(failures, 0) = 0 AS passed
FROM gaps
