-- The growth of every trend from the second quarter of 2023 to each of its quarters.
SELECT kind, place, quarter_start, base_trend, if(abs(growth) <= 0.00001, 0, growth) AS growth_pct
FROM (
    SELECT
        *,
        max(trend) FILTER (quarter_start = DATE '2023-04-01') OVER (PARTITION BY kind, place) AS base_trend,
        (trend - base_trend) / nullif(base_trend, 0) * 100 AS growth
    FROM decomposed_series
)
