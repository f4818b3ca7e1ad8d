-- The three highest and three lowest residuals of each series.
SELECT
    series, direction,
    row_number() OVER (
        PARTITION BY series, direction ORDER BY round(resid, 3) * if(direction = 'high', -1, 1), quarter_start
    ) AS extreme_rank,
    quarter_start, resid
FROM (SELECT *, unnest(['high', 'low']) AS direction FROM ward_decomposition WHERE resid IS NOT NULL)
QUALIFY extreme_rank <= 3
