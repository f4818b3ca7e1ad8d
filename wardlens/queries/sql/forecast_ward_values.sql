-- The features that a ward's properties share in each forecast year, with lags and outside figures as of 2025.
SELECT municipality, forecast_year, feature, number_value
FROM (
    SELECT municipality, transaction_year AS forecast_year, COLUMNS(* EXCLUDE (municipality))::DOUBLE
    FROM (SELECT * FROM ward_year_flags LEFT JOIN frozen_covariates USING (municipality))
    WHERE transaction_year BETWEEN 2025 AND 2030
) UNPIVOT INCLUDE NULLS (number_value FOR feature IN (COLUMNS(* EXCLUDE (municipality, forecast_year))))
