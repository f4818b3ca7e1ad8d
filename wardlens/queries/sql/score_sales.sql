-- Every sale valued by the stored model.
SELECT id, transaction_price, coalesce(sum(score), 0) AS prediction
FROM design_matrix
LEFT JOIN sale_cells USING (id)
GROUP BY ALL
