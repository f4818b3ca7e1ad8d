-- Each property's yearly forecasts in one row.
SELECT
    id, municipality,
    max(prediction) FILTER (forecast_year = 2025) AS pred_2025,
    max(prediction) FILTER (forecast_year = 2026) AS pred_2026,
    max(prediction) FILTER (forecast_year = 2027) AS pred_2027,
    max(prediction) FILTER (forecast_year = 2028) AS pred_2028,
    max(prediction) FILTER (forecast_year = 2029) AS pred_2029,
    max(prediction) FILTER (forecast_year = 2030) AS pred_2030
FROM forecast_recursive
GROUP BY ALL
