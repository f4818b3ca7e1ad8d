-- The gap-filled quarterly medians of wards and of stations, told apart by kind.
WITH members AS (
    SELECT 'ward' AS kind, municipality AS place, * FROM dated_sales
    UNION ALL SELECT 'station', nearest_station, * FROM dated_sales WHERE nearest_station IS NOT NULL
),
grid AS (
    SELECT kind, place, make_date(transaction_year, 3 * transaction_quarter - 2, 1) AS quarter_start
    FROM (SELECT DISTINCT kind, place FROM members)
    JOIN (SELECT DISTINCT kind, transaction_year FROM members) USING (kind)
    JOIN (SELECT DISTINCT kind, transaction_quarter FROM members) USING (kind)
),
cells AS (
    SELECT
        kind, place, quarter_start, count(id) AS sale_count, median(price_per_sqm) AS price,
        row_number() OVER (PARTITION BY kind, place ORDER BY quarter_start) AS x
    FROM grid
    LEFT JOIN members USING (kind, place, quarter_start)
    GROUP BY kind, place, quarter_start
),
anchored AS (
    SELECT
        *,
        max(if(price IS NULL, NULL, x)) OVER earlier AS x0, last_value(price IGNORE NULLS) OVER earlier AS y0,
        min(if(price IS NULL, NULL, x)) OVER later AS x1, last_value(price IGNORE NULLS) OVER later AS y1
    FROM cells
    WINDOW earlier AS (PARTITION BY kind, place ORDER BY x), later AS (PARTITION BY kind, place ORDER BY x DESC)
)
SELECT
    kind, place, quarter_start, sale_count, price AS median_price_per_sqm,
    if(x1 > x0, y0 + (y1 - y0) / (x1 - x0) * (x - x0), y0) AS filled_price
FROM anchored
