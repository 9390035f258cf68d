-- For every calendar month, each item and warehouse's latest inventory row up to then.
SELECT DISTINCT ON (month_end, item_key, warehouse_key) *
FROM (SELECT DISTINCT year_month AS month_end FROM dim_date)
JOIN described_stock_months ON ifnull(year_month, 0) <= month_end
ORDER BY year_month DESC NULLS LAST
