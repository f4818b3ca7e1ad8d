-- Each ward's guests and residents from 2026 to 2030, projected along their damped trends.
SELECT
    municipality, forecast_year,
    max(projected) FILTER (figure = 'actual_foreign_guests') AS actual_foreign_guests,
    max(projected) FILTER (figure = 'foreign_male_counts') AS foreign_male_counts,
    max(projected) FILTER (figure = 'foreign_female_counts') AS foreign_female_counts,
    max(projected) FILTER (figure = 'total_counts') AS total_counts,
    max(projected) FILTER (figure = 'include_foreign_household_counts') AS include_foreign_household_counts
FROM outside_figure_projections
WHERE origin = 2025
GROUP BY ALL
