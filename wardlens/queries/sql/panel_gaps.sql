-- The combinations of observed wards, years and quarter numbers that have no sale.
WITH ward_years AS (
    SELECT municipality, unnest((SELECT list(DISTINCT transaction_year) FROM dated_sales)) AS transaction_year
    FROM (SELECT DISTINCT municipality FROM dated_sales)
)
SELECT *, unnest((SELECT list(DISTINCT transaction_quarter) FROM dated_sales)) AS transaction_quarter FROM ward_years
EXCEPT
SELECT municipality, transaction_year, transaction_quarter FROM dated_sales
