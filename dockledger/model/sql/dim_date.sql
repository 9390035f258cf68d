SELECT d::DATE AS date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS year,
       month(d)::INT AS month, strftime(d, '%b') AS month_name,
       strftime(d, '%Y%m')::INT AS year_month, quarter(d)::INT AS quarter,
       (year(d) + (month(d) >= 4)::INT)::INT AS fiscal_year
FROM generate_series(DATE '2024-01-01', DATE '2026-03-31', INTERVAL 1 DAY) days(d)
