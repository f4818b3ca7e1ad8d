-- Each station's trend growth beside the city's and its distance from the venue.
SELECT
    nearest_station, sale_count, distance_to_yumeshima_km, growth_pct,
    growth_pct - (SELECT growth_q4_pct FROM trend_growth WHERE series = '大阪市') AS excess_points
FROM growth_since_groundbreaking
JOIN (SELECT nearest_station, count(*) AS sale_count FROM dated_sales GROUP BY ALL) ON nearest_station = place
JOIN station_distance_table USING (nearest_station)
WHERE kind = 'station' AND quarter_start = DATE '2025-10-01' AND growth_pct IS NOT NULL
