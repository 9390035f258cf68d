SELECT source_file, count(*) AS records, count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'duplicate_receipt_id') AS duplicate_receipt_id,
       count(*) FILTER (verdict = 'non_positive_qty') AS non_positive_qty,
       count(*) FILTER (verdict = 'unknown_po_line') AS unknown_po_line,
       count(*) FILTER (verdict = 'other') AS unaccounted,
       count(*) FILTER (
           verdict = 'accepted' AND strftime(try_cast(receipt_ts AS TIMESTAMP), '%Y-%m')
               < regexp_extract(source_file, '[0-9]{4}-[0-9]{2}')) AS late_accepted
FROM receipt_verdicts
GROUP BY source_file
