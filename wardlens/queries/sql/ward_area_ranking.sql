-- Wards by ascending mean floor area.
SELECT *, row_number() OVER (ORDER BY mean_area_sqm NULLS LAST, municipality) AS area_rank
FROM (SELECT municipality, avg(area_sqm::DOUBLE) AS mean_area_sqm FROM sale_unit_prices GROUP BY ALL)
