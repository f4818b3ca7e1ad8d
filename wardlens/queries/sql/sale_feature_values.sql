-- The design matrix with one row per sale and feature.
SELECT id, feature, number_value, NULL::VARCHAR AS text_value
FROM (
    SELECT
        id,
        COLUMNS(* EXCLUDE (
            id, transaction_price, municipality, layout, structure, current_use, future_use, city_planning,
            renovation, transaction_notes
        ))::DOUBLE
    FROM design_matrix
) UNPIVOT INCLUDE NULLS (number_value FOR feature IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT id, feature, NULL, text_value
FROM design_matrix UNPIVOT INCLUDE NULLS (
    text_value FOR feature IN (
        municipality, layout, structure, current_use, future_use, city_planning, renovation, transaction_notes
    )
)
