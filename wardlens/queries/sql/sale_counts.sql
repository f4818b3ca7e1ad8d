-- Sales per ward and quarter, per ward and in total.
SELECT 'ward_quarter' AS grain, municipality, transaction_year, transaction_quarter, count(*) AS sale_count
FROM silver_transactions
WHERE transaction_year IS NOT NULL
GROUP BY ALL
UNION ALL SELECT 'ward', municipality, NULL, NULL, count(*) FROM silver_transactions GROUP BY municipality
UNION ALL SELECT 'city', NULL, NULL, NULL, count(*) FROM silver_transactions
