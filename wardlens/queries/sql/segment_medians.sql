-- Yearly median unit prices per ward and segment.
SELECT
    municipality, attribute_type, attribute_value, transaction_year,
    count(*) AS sale_count, median(price_per_sqm) AS median_price_per_sqm
FROM sale_segments
WHERE transaction_year IS NOT NULL
GROUP BY ALL
