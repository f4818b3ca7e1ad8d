-- The first five feature rows of each ward, by id.
SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY id) AS preview_no
FROM feature_table
QUALIFY preview_no <= 5
