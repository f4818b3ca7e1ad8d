-- Every property valued in each forecast year with frozen lags.
SELECT id, municipality, forecast_year, coalesce(sum(score), 0) AS prediction
FROM (SELECT id, municipality, unnest(range(2025, 2031)) AS forecast_year FROM design_matrix)
LEFT JOIN (
    SELECT id, forecast_year, score
    FROM (SELECT municipality, forecast_year, cell_id, count(feature) AS ward_tests FROM static_ward_tests GROUP BY ALL)
    JOIN property_cells USING (municipality, cell_id, ward_tests)
) USING (id, forecast_year)
GROUP BY ALL
