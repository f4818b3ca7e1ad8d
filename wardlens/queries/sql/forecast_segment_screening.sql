-- Combinations of ward and segment ranked by their median index for 2030.
SELECT *, rank() OVER (ORDER BY round(index_2030, 6) DESC) AS segment_rank
FROM (
    SELECT municipality, attribute_type, attribute_value, count(*) AS property_count, median(price_index) AS index_2030
    FROM sale_segments
    JOIN property_indexes USING (id, municipality)
    WHERE forecast_year = 2030 AND price_index IS NOT NULL
    GROUP BY ALL
)
