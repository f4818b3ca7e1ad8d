WITH phases AS (
    UNPIVOT (SELECT * FROM event_phase_years)
    ON announcement, development_start, development_completion, implementation
    INTO NAME event_type VALUE first_year
),
measured AS (
    SELECT calendar_name, phases.municipality, event_type, first_year,
        count(*) FILTER (sale.municipality = phases.municipality AND transaction_year < first_year) AS before_count,
        count(*) FILTER (sale.municipality = phases.municipality AND transaction_year >= first_year) AS after_count,
        median(price_per_sqm) FILTER (sale.municipality = phases.municipality AND transaction_year < first_year)
            AS before_median,
        median(price_per_sqm) FILTER (sale.municipality = phases.municipality AND transaction_year >= first_year)
            AS after_median,
        100 * after_median / nullif(before_median, 0) AS ward_index,
        100 * median(price_per_sqm) FILTER (transaction_year >= first_year)
            / nullif(median(price_per_sqm) FILTER (transaction_year < first_year), 0) AS city_index
    FROM phases
    LEFT JOIN sale_unit_prices AS sale
        ON price_per_sqm IS NOT NULL AND transaction_year BETWEEN first_year - 3 AND first_year + 2
    GROUP BY 1, 2, 3, 4
)
SELECT *, 100 * ward_index / nullif(city_index, 0) AS relative_index FROM measured
