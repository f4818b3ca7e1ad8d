-- The correlation of distance from the venue and unit price in each quarter.
SELECT
    quarter_start, count(x) AS pair_count,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (
    SELECT
        quarter_start,
        if(price_per_sqm IS NULL, NULL, distance_to_yumeshima_km) AS x,
        if(distance_to_yumeshima_km IS NULL, NULL, price_per_sqm) AS y
    FROM dated_sales
    LEFT JOIN station_distance_table USING (nearest_station)
)
GROUP BY ALL
