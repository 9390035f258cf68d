SELECT po_number, po_line, supplier_code, supplier_name, country, item_code, category,
       warehouse_code, region, fiscal_year, month_name, order_value, received_value, is_otif
FROM described_order_lines
