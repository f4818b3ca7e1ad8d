-- The guest and resident figures of each ward and year with a sale, one per row.
SELECT municipality, transaction_year, figure, value::DOUBLE AS value
FROM (
    UNPIVOT (SELECT DISTINCT municipality, transaction_year, COLUMNS('_guests$|_counts$') FROM base_table)
    ON COLUMNS('_guests$|_counts$') INTO NAME figure VALUE value
)
