-- Trend growth of every ward and the city from the groundbreaking to the quarters of the event.
SELECT
    place AS series, base_trend,
    max(growth_pct) FILTER (quarter_start = DATE '2025-04-01') AS growth_q2_pct,
    max(growth_pct) FILTER (quarter_start = DATE '2025-07-01') AS growth_q3_pct,
    max(growth_pct) FILTER (quarter_start = DATE '2025-10-01') AS growth_q4_pct
FROM growth_since_groundbreaking
WHERE kind <> 'station'
GROUP BY ALL
