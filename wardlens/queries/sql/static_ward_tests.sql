-- The tests of ward features that hold in each ward and forecast year while the lags stay as of 2025.
SELECT municipality, forecast_year, cell_id, feature
FROM forecast_ward_values
JOIN model_tests USING (feature)
WHERE (number_value >= low AND number_value < high) OR (passes_null AND number_value IS NULL)
UNION ALL
SELECT municipality, forecast_year, unnest((SELECT list(cell_id) FROM price_model_terms)), NULL
FROM (SELECT DISTINCT municipality, forecast_year FROM forecast_ward_values)
