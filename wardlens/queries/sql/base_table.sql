-- Each city sale with guests, residents and the facility count.
SELECT
    s.*, g.actual_foreign_guests,
    r.foreign_male_counts, r.foreign_female_counts, r.total_counts, r.include_foreign_household_counts,
    f.facility_count
FROM silver_transactions s
LEFT JOIN silver_guests g ON g.survey_year = s.transaction_year
LEFT JOIN silver_residents r ON r.municipality = s.municipality AND r.survey_year = s.transaction_year
LEFT JOIN silver_facility_counts f ON f.municipality = s.municipality
