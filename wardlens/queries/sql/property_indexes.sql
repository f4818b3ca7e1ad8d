-- Each property's forecasts as an index on which 2025 is 100.
SELECT f.id, f.municipality, f.forecast_year, f.prediction / nullif(b.prediction, 0) * 100 AS price_index
FROM forecast_recursive f
JOIN forecast_recursive b ON b.id = f.id AND b.forecast_year = 2025
