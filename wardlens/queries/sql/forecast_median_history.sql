-- Each ward's median unit price: observed up to 2025, then predicted one year at a time from the years before.
WITH RECURSIVE history AS (
    SELECT
        municipality, 2026 AS forecast_year,
        list(median_price_per_sqm ORDER BY transaction_year DESC) AS latest_first
    FROM (
        SELECT municipality, unnest(range(2020, 2026)) AS transaction_year
        FROM (SELECT DISTINCT municipality FROM silver_transactions)
    )
    LEFT JOIN ward_year_medians USING (municipality, transaction_year)
    GROUP BY municipality
    UNION ALL (
        WITH passed AS (
            SELECT municipality, cell_id, feature
            FROM history
            JOIN static_ward_tests USING (municipality, forecast_year)
            WHERE feature IS NULL OR feature NOT LIKE '%year_ago'
            UNION ALL
            SELECT municipality, cell_id, feature
            FROM (
                SELECT
                    municipality,
                    'median_price_' || unnest(range(1, 6)) || 'year_ago' AS feature,
                    unnest(latest_first[1:5]) AS price
                FROM history
            )
            JOIN model_tests USING (feature)
            WHERE (price >= low AND price < high) OR (passes_null AND price IS NULL)
        ),
        predictions AS (
            SELECT id, sum(score) AS prediction
            FROM (SELECT municipality, cell_id, count(feature) AS ward_tests FROM passed GROUP BY ALL)
            JOIN property_cells USING (municipality, cell_id, ward_tests)
            GROUP BY id
        ),
        medians AS (
            SELECT municipality, median(coalesce(prediction, 0) / nullif(area_sqm, 0)) AS price
            FROM design_matrix
            LEFT JOIN predictions USING (id)
            GROUP BY municipality
        )
        SELECT municipality, forecast_year + 1, list_prepend(price, latest_first)
        FROM history
        JOIN medians USING (municipality)
        WHERE forecast_year <= 2030
    )
)
SELECT
    municipality, history_year, history_year > 2025 AS is_forecast,
    latest_first[2031 - history_year] AS median_price_per_sqm
FROM (SELECT *, unnest(range(2020, 2031)) AS history_year FROM history WHERE forecast_year = 2031)
