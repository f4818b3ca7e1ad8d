-- Each ward's medians of the guest, resident and lag features over its sales of 2025.
SELECT municipality, median(COLUMNS('_guests$|_counts$|year_ago$')::DOUBLE)
FROM feature_table
WHERE transaction_year = 2025
GROUP BY municipality
