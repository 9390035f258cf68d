-- Real withdrawals from stock, typed and with conformed codes. Malformed text fails the run.
WITH counted AS (
    SELECT issue_date, item_code, warehouse_code,
           CASE WHEN issued_qty IS NULL THEN NULL ELSE coalesce(
               try_cast(regexp_substr(issued_qty, r'\A *[+-]?\d+ *\z') AS INT),
               raise_error('Malformed issued_qty: "' || issued_qty || '"')) END AS issued_qty
    FROM bronze_stock_issues
)
SELECT CASE WHEN issue_date IS NULL THEN NULL ELSE coalesce(
           try_cast(regexp_substr(issue_date, r'\A *(?!0000)\d\d\d\d-\d\d-\d\d *\z') AS DATE),
           raise_error('Malformed issue_date: "' || issue_date || '"')) END AS issue_date,
       upper(trim(item_code)) AS item_code, upper(trim(warehouse_code)) AS warehouse_code,
       issued_qty
FROM counted
WHERE issued_qty > 0
