-- Trend, season and residual of every ward and the city.
SELECT place AS series, * EXCLUDE (kind, place) FROM decomposed_series WHERE kind <> 'station'
