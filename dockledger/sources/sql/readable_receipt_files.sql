-- The files that are one JSON array of well-typed receipts, with that array.
SELECT file_name, records
FROM (
    SELECT file_name, try_cast(body AS JSON) AS document, json_extract(document, '$[*]') AS records
    FROM receipt_files
)
WHERE json_type(document) = 'ARRAY' AND len(records) = len(list_filter(records, lambda r:
    json_type(r) = 'OBJECT'
    AND ifnull(json_type(r, '$.receipt_id'), 'NULL') IN ('NULL', 'VARCHAR')
    AND ifnull(json_type(r, '$.receipt_ts'), 'NULL') IN ('NULL', 'VARCHAR')
    AND ifnull(json_type(r, '$.warehouse'), 'NULL') IN ('NULL', 'VARCHAR')
    AND ifnull(json_type(r, '$.po_ref'), 'NULL') IN ('NULL', 'OBJECT')
    AND ifnull(json_type(r, '$.po_ref.number'), 'NULL') IN ('NULL', 'VARCHAR')
    AND ifnull(json_type(r, '$.po_ref.line'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND ifnull(json_type(r, '$.qty'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')))
