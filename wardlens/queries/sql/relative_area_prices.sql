-- The logarithm of each ward's and station's quarterly median unit price over the city's, where both are positive.
SELECT
    municipality, area_type, area_name, quarter_start, ln(area_median / median_price_per_sqm) AS log_ratio
FROM (
    SELECT municipality, area_type, area_name, quarter_start, median(price_per_sqm) AS area_median
    FROM (
        SELECT *, unnest(['ward', 'station']) AS area_type, unnest([municipality, nearest_station]) AS area_name
        FROM dated_sales
    )
    WHERE area_name IS NOT NULL
    GROUP BY ALL
)
JOIN city_quarter_medians USING (quarter_start)
WHERE area_median > 0 AND median_price_per_sqm > 0
