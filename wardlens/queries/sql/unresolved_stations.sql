-- The stations of city sales that have no distance, with their number of sales and the reason.
WITH replies AS (
    SELECT search_text, if(json_valid(reply_json), reply_json, NULL) AS reply FROM geocode_replies
)
SELECT
    nearest_station,
    count(*) AS sale_count,
    CASE
        WHEN search_text IS NULL THEN 'no reply'
        WHEN reply IS NULL THEN 'unreadable reply'
        WHEN (reply ->> 'status') = 'OK' THEN 'no coordinates'
        ELSE 'status ' || coalesce(reply ->> 'status', 'missing')
    END AS problem
FROM silver_transactions
JOIN station_distance_table USING (nearest_station)
LEFT JOIN replies ON search_text = nearest_station || '駅, 大阪府'
WHERE distance_to_yumeshima_km IS NULL
GROUP BY ALL
