-- Each segment's growth from 2023 to 2025, ranked within its ward.
SELECT *, rank() OVER (PARTITION BY municipality ORDER BY round(growth_pct, 6) DESC) AS growth_rank
FROM (
    SELECT
        municipality, attribute_type, attribute_value, a.sale_count AS start_count, b.sale_count AS end_count,
        (b.median_price_per_sqm - a.median_price_per_sqm) / a.median_price_per_sqm * 100 AS growth_pct
    FROM segment_medians a
    JOIN segment_medians b USING (municipality, attribute_type, attribute_value)
    WHERE a.transaction_year = 2023 AND b.transaction_year = 2025
        AND a.median_price_per_sqm <> 0 AND b.median_price_per_sqm IS NOT NULL
)
