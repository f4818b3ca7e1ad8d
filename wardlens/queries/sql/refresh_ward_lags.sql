-- Ward-year medians and lags of all sales, and how each row differs from the table as of 1 January 2025.
WITH early_medians AS (
    SELECT s.municipality, s.transaction_year, median(s.price_per_sqm) AS price
    FROM sale_unit_prices s
    JOIN raw_transactions r USING (id)
    WHERE r.received_at < TIMESTAMP '2025-01-01' AND s.transaction_year IS NOT NULL
    GROUP BY ALL
),
early AS (
    SELECT
        municipality, transaction_year,
        [price, lag(price, 1) OVER w, lag(price, 2) OVER w, lag(price, 3) OVER w, lag(price, 4) OVER w,
         lag(price, 5) OVER w] AS earlier
    FROM early_medians
    WINDOW w AS (PARTITION BY municipality ORDER BY transaction_year)
)
SELECT
    l.*,
    CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN list_bool_or([
            (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 0.001
            FOR pair IN list_zip(earlier, [
                median_price_per_sqm, median_price_1year_ago, median_price_2year_ago, median_price_3year_ago,
                median_price_4year_ago, median_price_5year_ago
            ])
        ]) THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM ward_year_lags l
LEFT JOIN early USING (municipality, transaction_year)
