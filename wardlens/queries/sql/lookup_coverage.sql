-- How many sales each lookup matches, misses, or cannot be asked about.
WITH probes AS (
    SELECT 'guests' AS lookup_name, transaction_year::VARCHAR AS lookup_key FROM silver_transactions
    UNION ALL SELECT 'residents', transaction_year || ' ' || municipality FROM silver_transactions
    UNION ALL SELECT 'facilities', municipality FROM silver_transactions
    UNION ALL SELECT 'stations', nearest_station FROM silver_transactions
),
held AS (
    SELECT 'guests' AS lookup_name, survey_year::VARCHAR AS lookup_key FROM silver_guests
    UNION SELECT 'residents', survey_year || ' ' || municipality FROM silver_residents
    UNION SELECT 'facilities', municipality FROM silver_facility_counts
    UNION SELECT 'stations', nearest_station FROM station_distance_table WHERE distance_to_yumeshima_km IS NOT NULL
)
SELECT
    n.lookup_name,
    count(h.lookup_key) AS matched_sales,
    count(p.lookup_key) - count(h.lookup_key) AS unmatched_sales,
    count(p.lookup_name) - count(p.lookup_key) AS null_key_sales,
    count(DISTINCT p.lookup_key) FILTER (h.lookup_key IS NULL) AS unmatched_keys
FROM (VALUES ('guests'), ('residents'), ('facilities'), ('stations')) n (lookup_name)
LEFT JOIN probes p ON p.lookup_name = n.lookup_name
LEFT JOIN held h ON h.lookup_name = p.lookup_name AND h.lookup_key = p.lookup_key
GROUP BY ALL
