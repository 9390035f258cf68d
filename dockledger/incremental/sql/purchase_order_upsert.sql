SELECT *, NULL::TIMESTAMP AS extracted_at, 'kept' AS change
FROM silver_purchase_orders ANTI JOIN usable_order_updates USING (po_number, po_line)
UNION ALL
SELECT *, if(EXISTS (FROM silver_purchase_orders stored
                     WHERE stored.po_number = image.po_number AND stored.po_line = image.po_line),
             'updated', 'inserted')
FROM usable_order_updates image
QUALIFY 1 = row_number() OVER (
    PARTITION BY po_number, po_line
    ORDER BY extracted_at DESC, supplier_code, item_code, warehouse_code, order_date,
             promised_date, ordered_qty, unit_price)
