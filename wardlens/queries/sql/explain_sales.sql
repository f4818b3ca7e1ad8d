-- Every sale's prediction as the contributions of the stored model's terms.
WITH terms AS (
    SELECT term, if(count(feature_b) = 0, max(feature_a), NULL) AS feature FROM price_model_terms GROUP BY ALL
)
SELECT id, term, number_value, text_value, coalesce(total, 0) AS contribution
FROM (SELECT id, unnest((SELECT list(term) FROM terms)) AS term FROM design_matrix)
JOIN terms USING (term)
LEFT JOIN sale_feature_values USING (id, feature)
LEFT JOIN (SELECT id, term, sum(score) AS total FROM sale_cells GROUP BY ALL) USING (id, term)
