-- The trends of the host ward, the unchosen ward and the city.
SELECT quarter_start, trend AS price_per_sqm, series
FROM ward_decomposition
WHERE series IN ('此花区', '鶴見区', '大阪市')
