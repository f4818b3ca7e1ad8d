-- Spearman's correlation of distance from the venue and unit price in each quarter. Tied values share their mean rank.
WITH ranked AS (
    SELECT
        quarter_start,
        (rank() OVER by_distance + count(*) OVER by_distance) / 2 AS x,
        (rank() OVER by_price + count(*) OVER by_price) / 2 AS y
    FROM dated_sales
    JOIN station_distance_table USING (nearest_station)
    WHERE distance_to_yumeshima_km IS NOT NULL AND price_per_sqm IS NOT NULL
    WINDOW
        by_distance AS (PARTITION BY quarter_start ORDER BY distance_to_yumeshima_km),
        by_price AS (PARTITION BY quarter_start ORDER BY price_per_sqm)
)
SELECT
    quarter_start, count(x) AS pair_count,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (SELECT DISTINCT quarter_start FROM dated_sales)
LEFT JOIN ranked USING (quarter_start)
GROUP BY ALL
