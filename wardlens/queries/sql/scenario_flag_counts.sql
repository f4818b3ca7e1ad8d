-- Property-years from 2026 to 2030 per ward and combination of the expo flags.
SELECT
    municipality, expo_announcement_flag, expo_development_start_flag, expo_development_completion_flag,
    expo_implementation_flag, count(*) AS property_years
FROM silver_transactions
JOIN ward_year_flags f USING (municipality)
WHERE f.transaction_year BETWEEN 2026 AND 2030
GROUP BY ALL
