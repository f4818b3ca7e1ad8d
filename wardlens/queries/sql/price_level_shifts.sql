-- Each area's relative prices cut into the cheapest stretches. Every step of the recursion allows one more cut.
WITH RECURSIVE points AS (
    SELECT
        *, dense_rank() OVER (ORDER BY municipality, area_type, area_name) AS area,
        row_number() OVER in_order AS place, log_ratio - lag(log_ratio) OVER in_order AS change
    FROM relative_area_prices
    WINDOW in_order AS (PARTITION BY municipality, area_type, area_name ORDER BY quarter_start)
),
areas AS (
    SELECT area, municipality, area_type, area_name, count(*) AS n, ln(count(*)) * avg(change * change) AS penalty
    FROM points
    GROUP BY ALL
    HAVING n >= 8
),
stretches AS MATERIALIZED (
    SELECT
        area, opening.place AS first_place, closing.place AS last_place,
        opening.quarter_start AS first_quarter, closing.quarter_start AS last_quarter,
        count(*) OVER so_far AS quarter_count, avg(closing.log_ratio) OVER so_far AS mean,
        count(*) OVER so_far * var_pop(closing.log_ratio) OVER so_far AS cost
    FROM points AS opening
    JOIN points AS closing USING (area)
    WHERE closing.place >= opening.place
    WINDOW so_far AS (PARTITION BY area, opening.place ORDER BY closing.place)
    QUALIFY quarter_count >= 4
),
ways AS (
    SELECT area, last_place, cost, [last_place] AS ends FROM stretches WHERE first_place = 1
    UNION ALL
    SELECT
        ways.area, added.last_place, min(ways.cost + added.cost),
        arg_min(ends || [added.last_place], (round(ways.cost + added.cost, 9), ends))
    FROM ways
    JOIN stretches AS added ON added.area = ways.area AND added.first_place = ways.last_place + 1
    GROUP BY ALL
),
cheapest AS (
    SELECT area, arg_min(ends, (round(cost + penalty * (len(ends) - 1), 9), len(ends), ends)) AS ends
    FROM ways
    JOIN areas USING (area)
    WHERE last_place = n
    GROUP BY area
),
chosen AS (
    SELECT area, unnest([0] || ends[:-2]) + 1 AS first_place, unnest(ends) AS last_place FROM cheapest
)
SELECT
    municipality, area_type, area_name, first_quarter, last_quarter, quarter_count, 100 * exp(mean) AS relative_level,
    100 * exp(lag(mean) OVER (PARTITION BY area ORDER BY first_place)) AS previous_level,
    CASE WHEN first_place > 1 THEN EXISTS (
        SELECT 1
        FROM event_calendar AS news
        WHERE news.municipality = areas.municipality AND event_type = 'announcement'
            AND event_year BETWEEN year(first_quarter) - 3 AND year(first_quarter)
    ) END AS announced
FROM chosen
JOIN stretches USING (area, first_place, last_place)
JOIN areas USING (area)
