-- Every property with each cell whose tests of the property's own features hold; ward_tests more have to hold.
WITH own_tests AS (SELECT * FROM model_tests ANTI JOIN forecast_ward_values USING (feature)),
needs AS (
    SELECT cell_id, term, score, count(o.side) AS own_tests, count(t.side) - count(o.side) AS ward_tests
    FROM price_model_terms
    LEFT JOIN model_tests t USING (cell_id)
    LEFT JOIN own_tests o USING (cell_id, side)
    GROUP BY ALL
),
passed AS (
    SELECT id, cell_id, count(*) AS own_tests
    FROM sale_feature_values
    JOIN own_tests USING (feature)
    WHERE (number_value >= low AND number_value < high) OR text_value = category
        OR (passes_null AND number_value IS NULL AND text_value IS NULL)
    GROUP BY ALL
    UNION ALL
    SELECT id, unnest((SELECT list(cell_id) FROM needs WHERE own_tests = 0)), 0 FROM design_matrix
)
SELECT id, municipality, cell_id, term, score, ward_tests
FROM passed
JOIN needs USING (cell_id, own_tests)
JOIN design_matrix USING (id)
