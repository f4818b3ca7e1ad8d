-- Every station of a city sale with its coordinates and its distance to the venue.
WITH places AS (
    SELECT search_text, json_extract(reply, '$.results[0].geometry.location') AS place
    FROM (SELECT search_text, if(json_valid(reply_json), reply_json, NULL) AS reply FROM geocode_replies)
    WHERE json_extract_string(reply, '$.status') = 'OK'
),
resolved AS (
    SELECT search_text, TRY_CAST(place ->> 'lat' AS DOUBLE) AS lat, TRY_CAST(place ->> 'lng' AS DOUBLE) AS lng
    FROM places
    WHERE json_type(place, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(place, '$.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT
    nearest_station, s.lat AS latitude, s.lng AS longitude,
    2 * 6371.0 * asin(sqrt(
        sin(radians(v.lat - s.lat) / 2) ** 2
        + cos(radians(s.lat)) * cos(radians(v.lat)) * sin(radians(v.lng - s.lng) / 2) ** 2
    )) AS distance_to_yumeshima_km
FROM (SELECT DISTINCT nearest_station FROM silver_transactions WHERE nearest_station IS NOT NULL)
LEFT JOIN resolved s ON s.search_text = nearest_station || '駅, 大阪府'
LEFT JOIN resolved v ON v.search_text = '夢洲駅, 大阪府'
