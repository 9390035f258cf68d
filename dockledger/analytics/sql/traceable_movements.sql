SELECT *
FROM movement_ledger
WHERE item_code IS NOT NULL AND warehouse_code IS NOT NULL AND movement_date IS NOT NULL
