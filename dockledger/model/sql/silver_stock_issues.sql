SELECT issue_date::DATE AS issue_date, upper(trim(COLUMNS('.*_code'), ' ')),
       issued_qty::INT AS issued_qty
FROM stock_issues
WHERE issued_qty::INT > 0
