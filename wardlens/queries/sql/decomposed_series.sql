-- STL of the series of every ward, every station and the city. Each smoother is a table of weights.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY kind, place ORDER BY quarter_start) - 1 AS t,
        count(*) OVER (PARTITION BY kind, place) AS n,
        dense_rank() OVER (ORDER BY kind, place) AS series_no
    FROM (
        SELECT kind, place, quarter_start, filled_price AS observed FROM filled_panels
        UNION ALL SELECT 'city', '大阪市', quarter_start, median_price_per_sqm FROM city_quarter_medians
    )
    WHERE observed IS NOT NULL
),
-- A smoother runs over every stride-th point from phase on, and extrapolates margin points at both ends.
runs AS (
    SELECT *, (n - phase + stride - 1) // stride AS points
    FROM (SELECT DISTINCT n FROM points)
    JOIN (
        SELECT *, unnest(range(stride)) AS phase
        FROM (VALUES ('cycle', 7, 4, 1), ('low', 5, 1, 0), ('trend', 9, 1, 0)) v (smoother, width, stride, margin)
    ) ON n >= 8
),
neighbours AS (
    SELECT *
    FROM (SELECT *, unnest(range(points)) AS j FROM (SELECT *, unnest(range(-margin, points + margin)) AS i FROM runs))
    QUALIFY row_number() OVER (PARTITION BY n, smoother, phase, i ORDER BY abs(j - i), j) <= width
),
tricubes AS (
    SELECT *, (1 - (abs(j - i) / (max(abs(j - i)) OVER fit + greatest(width - points, 0) // 2)) ** 3) ** 3 AS w
    FROM neighbours
    WINDOW fit AS (PARTITION BY n, smoother, phase, i)
),
centred AS (
    SELECT *, sum(w * j) OVER fit / sum(w) OVER fit AS centre
    FROM tricubes
    WINDOW fit AS (PARTITION BY n, smoother, phase, i)
),
weights AS MATERIALIZED (
    SELECT
        n, smoother, phase + stride * i AS target, phase + stride * j AS t,
        w / sum(w) OVER fit + w * (i - centre) * (j - centre) / sum(w * (j - centre) ** 2) OVER fit AS weight
    FROM centred
    WINDOW fit AS (PARTITION BY n, smoother, phase, i)
),
-- The season is the smoothed cycle less its low-pass: moving averages of 4, 4 and 3, then the 'low' smoother.
season_weights AS MATERIALIZED (
    SELECT n, f.target, c.t, sum(f.weight * c.weight) AS weight
    FROM (
        SELECT DISTINCT n, target, target AS t, 1 AS weight FROM weights WHERE smoother = 'low'
        UNION ALL
        SELECT n, target, t + unnest(range(-4, 5)), -weight * unnest([1, 3, 6, 9, 10, 9, 6, 3, 1]) / 48
        FROM weights
        WHERE smoother = 'low'
    ) f
    JOIN weights c USING (n)
    WHERE c.smoother = 'cycle' AND c.target = f.t
    GROUP BY ALL
),
passes AS (
    SELECT 0 AS pass, series_no, t, 0::DOUBLE AS trend, 0::DOUBLE AS seasonal FROM points WHERE n >= 8
    UNION ALL (
        WITH seasons AS (
            SELECT pass, series_no, target AS t, sum(weight * (observed - trend)) AS seasonal
            FROM passes
            JOIN points USING (series_no, t)
            JOIN season_weights USING (n, t)
            WHERE pass < 5
            GROUP BY pass, series_no, target
        )
        SELECT pass + 1, series_no, target, sum(weight * (observed - seasonal)), max(seasonal) FILTER (t = target)
        FROM seasons
        JOIN points USING (series_no, t)
        JOIN weights USING (n, t)
        WHERE smoother = 'trend'
        GROUP BY pass, series_no, target
    )
)
SELECT
    kind, place, quarter_start, observed, trend,
    if(abs(p.seasonal) <= 0.01, 0, p.seasonal) AS seasonal,
    if(abs(observed - trend - p.seasonal) <= 0.01, 0, observed - trend - p.seasonal) AS resid
FROM points
LEFT JOIN (SELECT * FROM passes WHERE pass = 5) p USING (series_no, t)
