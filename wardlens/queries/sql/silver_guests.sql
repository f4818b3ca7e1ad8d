-- Foreign guests per year.
SELECT survey_year, actual_foreign_guests FROM raw_guests ORDER BY survey_year
