-- The city-wide median unit price of each quarter.
SELECT
    transaction_year, transaction_quarter, quarter_start,
    transaction_year || 'Q' || transaction_quarter AS quarter_label,
    count(price_per_sqm) AS priced_count, median(price_per_sqm) AS median_price_per_sqm
FROM dated_sales
GROUP BY ALL
