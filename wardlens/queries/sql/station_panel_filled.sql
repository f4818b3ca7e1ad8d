-- Every station's quarterly medians with gaps filled along straight lines.
SELECT place AS nearest_station, * EXCLUDE (kind, place) FROM filled_panels WHERE kind = 'station'
