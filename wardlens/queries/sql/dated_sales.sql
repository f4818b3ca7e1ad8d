-- The sales that have a year, with the first day of their quarter.
SELECT *, make_date(transaction_year, 3 * transaction_quarter - 2, 1) AS quarter_start
FROM sale_unit_prices
WHERE transaction_year IS NOT NULL
