SELECT DISTINCT ON (item_key, warehouse_key)
       item_key, warehouse_key, item_code, warehouse_code, year_month, closing_qty, closing_value
FROM described_stock_months
ORDER BY year_month DESC NULLS LAST
