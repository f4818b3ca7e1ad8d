-- The median unit price of each ward and year.
SELECT
    municipality, transaction_year,
    count(*) AS sale_count, count(price_per_sqm) AS priced_count, median(price_per_sqm) AS median_price_per_sqm
FROM sale_unit_prices
WHERE transaction_year IS NOT NULL
GROUP BY ALL
