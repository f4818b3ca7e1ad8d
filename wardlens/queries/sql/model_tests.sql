-- The stored model with one row per test of a cell. A value passes if it is null, in range or the category.
SELECT
    cell_id, side, feature,
    coalesce(test = 'missing', false) AS passes_null,
    if(test = 'range', coalesce(low, '-inf'), NULL) AS low,
    if(test = 'range', coalesce(high, 'inf'), NULL) AS high,
    if(test = 'equal', category, NULL) AS category
FROM (
    SELECT
        cell_id, 'a' AS side,
        feature_a AS feature, test_a AS test, low_a AS low, high_a AS high, category_a AS category
    FROM price_model_terms
    UNION ALL SELECT cell_id, 'b', feature_b, test_b, low_b, high_b, category_b FROM price_model_terms
)
WHERE feature IS NOT NULL
