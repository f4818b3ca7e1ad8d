-- The base table with unit price, lags, event flags and distance.
SELECT
    b.* REPLACE (if(b.area_no_max_limit_flag = 1, 2000, b.area_sqm) AS area_sqm),
    l.* EXCLUDE (id, municipality, transaction_year),
    e.* EXCLUDE (id, municipality, transaction_year),
    d.distance_to_yumeshima_km
FROM base_table b
JOIN lag_features l ON l.id = b.id
JOIN event_flags e ON e.id = b.id
LEFT JOIN station_distance_table d ON d.nearest_station = b.nearest_station
