-- Every property valued in each forecast year, the lags following the forecast medians.
SELECT id, municipality, forecast_year, coalesce(sum(score), 0) AS prediction
FROM (SELECT id, municipality, unnest(range(2025, 2031)) AS forecast_year FROM design_matrix)
LEFT JOIN recursive_forecast_cells USING (id, forecast_year)
GROUP BY ALL
