-- The median unit price of each ward and quarter, and when its last sale arrived.
SELECT
    s.municipality, s.transaction_year, s.transaction_quarter, count(*) AS sale_count,
    median(s.price_per_sqm) AS median_price_per_sqm, max(r.received_at) AS last_received_at
FROM dated_sales s
JOIN raw_transactions r USING (id)
GROUP BY ALL
