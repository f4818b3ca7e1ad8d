-- Ward-year medians with those of the ward's five previous years that had sales.
SELECT
    municipality, transaction_year, median_price_per_sqm,
    lag(median_price_per_sqm, 1) OVER years AS median_price_1year_ago,
    lag(median_price_per_sqm, 2) OVER years AS median_price_2year_ago,
    lag(median_price_per_sqm, 3) OVER years AS median_price_3year_ago,
    lag(median_price_per_sqm, 4) OVER years AS median_price_4year_ago,
    lag(median_price_per_sqm, 5) OVER years AS median_price_5year_ago
FROM ward_year_medians
WINDOW years AS (PARTITION BY municipality ORDER BY transaction_year)
