SELECT file_name AS source_file, position::INT AS position, record ->> 'receipt_id' AS receipt_id,
       record ->> 'receipt_ts' AS receipt_ts, record ->> 'warehouse' AS warehouse,
       record ->> '$.po_ref.number' AS po_ref_number,
       (record ->> '$.po_ref.line')::BIGINT AS po_ref_line, (record ->> 'qty')::BIGINT AS qty
FROM (
    SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM readable_receipt_files
)
