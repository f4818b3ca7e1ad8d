-- Each ward's figures projected five years on from four origins, by the damped trend that predicted them best so far.
WITH RECURSIVE points AS (
    SELECT
        *, row_number() OVER so_far AS number, lead(value) OVER so_far IS NULL AS is_last,
        (value - lag(value) OVER so_far) / (transaction_year - lag(transaction_year) OVER so_far) AS slope
    FROM ward_year_outside_figures
    JOIN (VALUES (2016), (2019), (2022), (2025)) AS origins(origin) ON transaction_year <= origin
    WINDOW so_far AS (PARTITION BY origin, municipality, figure ORDER BY transaction_year)
),
states AS (
    SELECT
        origin, municipality, figure, damping, level_gain, trend_gain, number, is_last, transaction_year, value,
        value AS level, coalesce(slope, 0) AS trend, 0e0 AS squares
    FROM points,
        (VALUES (0e0), (0.8e0), (0.9e0), (0.98e0)) AS dampings(damping),
        (VALUES (1e0), (0.8e0), (0.5e0)) AS level_gains(level_gain),
        (VALUES (0.05e0), (0.2e0), (0.5e0)) AS trend_gains(trend_gain)
    WHERE number = 2 OR number = 1 AND is_last
    UNION ALL
    SELECT * EXCLUDE (expected, error)
    FROM (
        SELECT
            origin, municipality, figure, damping, level_gain, trend_gain,
            later.number, later.is_last, later.transaction_year, later.value,
            earlier.level + earlier.trend * damping
                * (1 - pow(damping, later.transaction_year - earlier.transaction_year)) / (1 - damping) AS expected,
            later.value - expected AS error,
            expected + level_gain * error,
            earlier.trend * pow(damping, later.transaction_year - earlier.transaction_year)
                + trend_gain * (level_gain * error),
            earlier.squares + error * error
        FROM states AS earlier
        JOIN points AS later USING (origin, municipality, figure)
        WHERE later.number = earlier.number + 1
    )
),
best AS (
    SELECT *
    FROM states
    WHERE is_last
    QUALIFY 1 = row_number() OVER (
        PARTITION BY origin, municipality, figure ORDER BY squares::FLOAT, damping, level_gain DESC, trend_gain
    )
)
SELECT
    origin, municipality, figure, origin + ahead AS forecast_year, value AS last_value,
    greatest(level + trend * damping * (1 - pow(damping, forecast_year - transaction_year)) / (1 - damping), 0)
        AS projected
FROM best, range(1, 6) AS horizons(ahead)
