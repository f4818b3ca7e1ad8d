-- Every series' residual in the quarter of each milestone.
WITH moments AS (
    SELECT
        series,
        unnest([DATE '2015-07-28', DATE '2018-11-24', DATE '2023-04-13', DATE '2025-04-13']) AS milestone_date,
        unnest(['候補地発表', '開催決定', '起工式', '万博開催']) AS label
    FROM (SELECT DISTINCT series FROM ward_decomposition)
)
SELECT series, milestone_date, label, quarter_start, resid, spike
FROM (SELECT *, date_trunc('quarter', milestone_date)::DATE AS quarter_start FROM moments)
LEFT JOIN residual_anomalies USING (series, quarter_start)
