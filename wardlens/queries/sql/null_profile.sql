-- The type and completeness of every feature column.
SELECT column_name, facts.data_type, facts.filled AS non_null_count, facts.total - facts.filled AS null_count
FROM (
    UNPIVOT (
        SELECT {
            'data_type': replace(lower(typeof(first(COLUMNS(*)))), 'varchar', 'string'),
            'filled': count(COLUMNS(*)),
            'total': count(1)
        }
        FROM feature_table
    )
    ON COLUMNS(*) INTO NAME column_name VALUE facts
)
