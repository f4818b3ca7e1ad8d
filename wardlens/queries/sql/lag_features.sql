-- Each sale with its ward's medians in the five previous years that had sales.
SELECT id, municipality, transaction_year, price_per_sqm, COLUMNS('year_ago')
FROM sale_unit_prices
LEFT JOIN ward_year_lags USING (municipality, transaction_year)
