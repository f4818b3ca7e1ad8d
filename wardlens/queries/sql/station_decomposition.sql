-- Trend, season and residual of every station.
SELECT place AS nearest_station, * EXCLUDE (kind, place) FROM decomposed_series WHERE kind = 'station'
