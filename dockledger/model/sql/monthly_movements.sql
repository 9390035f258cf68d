SELECT item_code, warehouse_code, year_month, sum(COLUMNS('qty_.*'))::BIGINT
FROM movement_ledger
GROUP BY ALL
