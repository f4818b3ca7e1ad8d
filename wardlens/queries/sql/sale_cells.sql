-- Every sale with each cell of the stored model whose tests it passes.
WITH passed AS (
    SELECT id, cell_id, count(*) AS tests
    FROM sale_feature_values
    JOIN model_tests USING (feature)
    WHERE (number_value >= low AND number_value < high) OR text_value = category
        OR (passes_null AND number_value IS NULL AND text_value IS NULL)
    GROUP BY ALL
    UNION ALL
    SELECT id, unnest((SELECT list(cell_id) FROM price_model_terms WHERE feature_a IS NULL AND feature_b IS NULL)), 0
    FROM design_matrix
)
SELECT id, cell_id, term, score
FROM passed
JOIN price_model_terms USING (cell_id)
WHERE tests = (feature_a IS NOT NULL)::INT + (feature_b IS NOT NULL)::INT
