WITH years AS (
    SELECT country, year, count(*) AS lines, round(sum(order_value))::HUGEINT AS rupees,
           sum(is_otif) AS otif, nullif(count(first_receipt_date), 0) AS delivered,
           sum(lead_time_days) AS days, nullif(count(lead_time_days), 0) AS timed
    FROM described_order_lines
    GROUP BY country, year
), tenths AS (
    SELECT now.country, now.lines, now.rupees,
           (2000 * now.otif + now.delivered) // (2 * now.delivered) AS rate,
           (20 * now.days + sign(now.days) * now.timed) // (2 * now.timed) AS lead,
           ifnull(now.delivered, 1) * earlier.delivered AS under,
           if(now.delivered IS NULL, 0, now.otif) * earlier.delivered
               - earlier.otif * ifnull(now.delivered, 1) AS gain,
           (2000 * gain + sign(gain) * under) // (2 * under) AS change
    FROM years now
    LEFT JOIN years earlier
        ON earlier.year = 2024 AND earlier.country IS NOT DISTINCT FROM now.country
    WHERE now.year = 2025
)
SELECT country, format('{:,}', lines) AS po_lines,
       if(rupees < 0, '-', '') || '₹ ' || format('{:,}', abs(rupees)::BIGINT) AS order_value,
       (rate * 0.1) || '%' AS otif_rate, (lead * 0.1)::VARCHAR AS avg_lead_time_days,
       if(change > 0, '+', '') || (change * 0.1) AS otif_change_pts
FROM tenths
