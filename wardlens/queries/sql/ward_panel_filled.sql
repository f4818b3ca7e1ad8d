-- Every ward's quarterly medians with gaps filled along straight lines.
SELECT place AS municipality, * EXCLUDE (kind, place) FROM filled_panels WHERE kind = 'ward'
