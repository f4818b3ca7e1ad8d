-- How far frozen and projected figures were from the later ones in the three test years of each fold.
SELECT
    ((origin - 2013) // 3)::BIGINT AS fold, figure, count(*) AS compared_count,
    avg(abs(last_value - value)) AS frozen_mae, avg(abs(projected - value)) AS projected_mae
FROM outside_figure_projections
JOIN ward_year_outside_figures USING (municipality, figure)
WHERE origin < 2025 AND forecast_year <= origin + 3 AND forecast_year = transaction_year
GROUP BY ALL
