SELECT source_table, column_name, raw_value, count(*) AS row_count
FROM malformed_cells
GROUP BY ALL
