-- Resident counts, the ward names of 2025 without their six-character prefix.
SELECT
    if(survey_year = 2025, substr(municipality, 7), municipality) AS municipality,
    foreign_male_counts, foreign_female_counts, total_counts, include_foreign_household_counts, survey_year
FROM raw_residents
