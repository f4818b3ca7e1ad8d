-- Sales received per ward and month, and how many came after the following quarter had ended.
SELECT
    s.municipality, date_trunc('month', r.received_at)::DATE AS month_start, count(*) AS sale_count,
    count(*) FILTER (r.received_at >= d.quarter_start + INTERVAL 6 MONTH) AS late_count,
    count(*) FILTER (s.transaction_year IS NULL) AS undated_count
FROM silver_transactions s
JOIN raw_transactions r USING (id)
LEFT JOIN dated_sales d USING (id)
GROUP BY ALL
