-- How often each value of the descriptive columns occurs in each ward.
WITH counts AS (
    SELECT municipality, column_name, category_value, count(*) AS sale_count
    FROM silver_transactions
    UNPIVOT INCLUDE NULLS (
        category_value FOR column_name IN (layout, structure, current_use, future_use, renovation, transaction_notes)
    )
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN category_value IS NOT NULL THEN
        rank() OVER (PARTITION BY municipality, column_name, category_value IS NULL ORDER BY sale_count DESC)
    END AS frequency_rank
FROM counts
