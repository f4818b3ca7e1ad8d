-- Each sale with the phases that its ward had reached in its year.
SELECT s.id, f.*
FROM silver_transactions s
JOIN ward_year_flags f ON f.municipality = s.municipality AND f.transaction_year IS NOT DISTINCT FROM s.transaction_year
