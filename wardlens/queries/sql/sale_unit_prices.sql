-- Each city sale with its price per square metre, an open-ended area counting as 2000.
SELECT *, transaction_price::DOUBLE / nullif(area_sqm, 0) AS price_per_sqm
FROM (SELECT * REPLACE (if(area_no_max_limit_flag = 1, 2000, area_sqm) AS area_sqm) FROM silver_transactions)
