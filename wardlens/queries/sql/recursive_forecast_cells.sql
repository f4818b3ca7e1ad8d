-- The cells that hold for every property in each forecast year when the lags follow the forecast medians.
WITH passed AS (
    SELECT * FROM static_ward_tests WHERE feature IS NULL OR feature NOT LIKE '%year_ago'
    UNION ALL
    SELECT municipality, history_year + years, cell_id, feature
    FROM (SELECT *, median_price_per_sqm AS price, unnest(range(1, 6)) AS years FROM forecast_median_history)
    JOIN model_tests ON feature = 'median_price_' || years || 'year_ago'
    WHERE history_year + years BETWEEN 2025 AND 2030
        AND ((price >= low AND price < high) OR (passes_null AND price IS NULL))
)
SELECT id, forecast_year, term, score
FROM (SELECT municipality, forecast_year, cell_id, count(feature) AS ward_tests FROM passed GROUP BY ALL)
JOIN property_cells USING (municipality, cell_id, ward_tests)
