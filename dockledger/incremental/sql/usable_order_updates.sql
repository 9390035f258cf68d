SELECT trim(po_number, ' ') AS po_number, try_cast(po_line AS INT) AS po_line,
       upper(trim(COLUMNS('.*_code'), ' ')), try_cast(COLUMNS('.*_date') AS DATE),
       try_cast(ordered_qty AS INT) AS ordered_qty,
       try_cast(unit_price AS DECIMAL(12, 2)) AS unit_price, extracted_at
FROM po_updates raw
WHERE raw.po_number IS NOT NULL AND raw.po_line IS NOT NULL AND NOT EXISTS (
    FROM malformed_cells
    WHERE raw_value = CASE column_name
        WHEN 'po_line' THEN raw.po_line WHEN 'ordered_qty' THEN raw.ordered_qty
        WHEN 'order_date' THEN raw.order_date WHEN 'promised_date' THEN raw.promised_date
        WHEN 'unit_price' THEN raw.unit_price END)
