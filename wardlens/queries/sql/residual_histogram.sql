-- The residuals of each series counted in ten equal bins.
WITH spans AS (
    SELECT
        series, min(resid) = max(resid) AS flat,
        min(resid) - if(flat, 0.5, 0) AS low, max(resid) + if(flat, 0.5, 0) AS high
    FROM ward_decomposition
    WHERE resid IS NOT NULL
    GROUP BY series
),
bins AS (
    SELECT
        series, flat, bin_no,
        low + (bin_no - 1) * ((high - low) / 10) AS bin_low,
        if(bin_no = 10, high, low + bin_no * ((high - low) / 10)) AS bin_high
    FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM spans)
)
SELECT
    series, bin_no, bin_low, bin_high,
    count(resid) FILTER (if(flat, bin_no = 6, resid >= bin_low AND (resid < bin_high OR bin_no = 10))) AS quarter_count
FROM bins
JOIN ward_decomposition USING (series)
GROUP BY ALL
