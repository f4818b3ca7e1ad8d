-- Residuals against a band of 1.96 standard deviations of the city's.
SELECT *, (resid > band_limit)::BIGINT - (resid < -band_limit)::BIGINT AS spike
FROM (
    SELECT
        series, quarter_start, resid,
        (SELECT 1.96 * stddev_samp(resid) FROM ward_decomposition WHERE series = '大阪市') AS band_limit
    FROM ward_decomposition
    WHERE resid IS NOT NULL
)
