-- Every property's recursive forecast for 2030 as the contributions of the stored model's terms.
WITH shared AS (
    SELECT municipality, feature, number_value
    FROM forecast_ward_values
    WHERE forecast_year = 2030 AND feature NOT LIKE '%year_ago'
    UNION ALL
    SELECT municipality, 'median_price_' || (2030 - history_year) || 'year_ago', median_price_per_sqm
    FROM forecast_median_history
),
totals AS (SELECT id, term, sum(score) AS total FROM recursive_forecast_cells WHERE forecast_year = 2030 GROUP BY ALL)
SELECT
    id, term, if(s.feature IS NULL, e.number_value, s.number_value) AS number_value, text_value,
    coalesce(total, 0) AS contribution
FROM explain_sales e
JOIN design_matrix d USING (id)
LEFT JOIN totals USING (id, term)
LEFT JOIN shared s ON s.municipality = d.municipality AND s.feature = term
