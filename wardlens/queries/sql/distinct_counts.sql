-- The number of distinct values of every feature column.
SELECT * FROM (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM feature_table)
    ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
)
