-- The highest trend of each series, its first quarter at that level, and the highest of all.
SELECT series, peak_trend, min(quarter_start) AS peak_quarter, overall_peak
FROM (
    SELECT *, max(trend) OVER (PARTITION BY series) AS peak_trend, max(trend) OVER () AS overall_peak
    FROM ward_decomposition
)
WHERE peak_trend - trend <= 0.001
GROUP BY ALL
