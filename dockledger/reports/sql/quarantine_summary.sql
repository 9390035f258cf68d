SELECT reason, count(*) AS receipts
FROM silver_receipts_quarantine
GROUP BY reason
