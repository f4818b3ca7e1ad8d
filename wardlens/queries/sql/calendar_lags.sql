-- Each sale with its ward's medians one to five calendar years earlier.
SELECT
    s.id, s.municipality, s.transaction_year,
    max(median_price_per_sqm) FILTER (m.transaction_year = s.transaction_year - 1) AS median_price_1year_ago,
    max(median_price_per_sqm) FILTER (m.transaction_year = s.transaction_year - 2) AS median_price_2year_ago,
    max(median_price_per_sqm) FILTER (m.transaction_year = s.transaction_year - 3) AS median_price_3year_ago,
    max(median_price_per_sqm) FILTER (m.transaction_year = s.transaction_year - 4) AS median_price_4year_ago,
    max(median_price_per_sqm) FILTER (m.transaction_year = s.transaction_year - 5) AS median_price_5year_ago
FROM silver_transactions s
LEFT JOIN ward_year_medians m USING (municipality)
GROUP BY ALL
