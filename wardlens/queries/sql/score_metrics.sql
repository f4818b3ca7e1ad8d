-- The stored model's error per ward and year.
SELECT
    municipality, transaction_year, count(*) AS sale_count,
    avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss) / greatest(price, 2.220446049250313e-16)) AS mape,
    CASE WHEN count(DISTINCT price) > 1 THEN 1 - avg(miss * miss) / var_pop(price) END AS r2
FROM (
    SELECT municipality, transaction_year, s.transaction_price::DOUBLE AS price, prediction - price AS miss
    FROM score_sales s
    JOIN design_matrix USING (id)
)
WHERE price IS NOT NULL AND transaction_year IS NOT NULL
GROUP BY ALL
