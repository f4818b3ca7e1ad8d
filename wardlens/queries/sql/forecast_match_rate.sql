-- The share of properties whose forecast equals that of the year before.
WITH steps AS (
    SELECT
        forecast_kind, forecast_year,
        abs(prediction - lag(prediction) OVER (PARTITION BY forecast_kind, id ORDER BY forecast_year)) < 0.001 AS same
    FROM (
        SELECT 'static' AS forecast_kind, * FROM forecast_static
        UNION ALL SELECT 'recursive', * FROM forecast_recursive
    )
)
SELECT
    forecast_kind, forecast_year, count(*) AS property_count, count(*) FILTER (same) AS equal_count,
    equal_count / property_count AS match_rate, bool_and(same) AS all_equal
FROM steps
WHERE forecast_year > 2025
GROUP BY forecast_kind, forecast_year
