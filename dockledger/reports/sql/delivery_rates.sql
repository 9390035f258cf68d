SELECT ((2000 * sum(is_otif) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(5, 1) AS otif_pct,
       ((2000 * sum(is_on_time) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(5, 1) AS on_time_pct,
       ((2000 * sum(is_in_full) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(5, 1) AS in_full_pct,
       median(lead_time_days) AS median_lead_time_days
FROM fact_po_line
WHERE first_receipt_date IS NOT NULL
