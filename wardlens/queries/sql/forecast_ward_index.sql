-- The median index of each ward's properties, and the ward's rank in each year.
SELECT
    *,
    CASE WHEN rate_of_increase IS NOT NULL THEN
        rank() OVER (PARTITION BY forecast_year ORDER BY round(rate_of_increase, 6) DESC NULLS LAST)
    END AS ward_rank
FROM (SELECT municipality, forecast_year, median(price_index) AS rate_of_increase FROM property_indexes GROUP BY ALL)
