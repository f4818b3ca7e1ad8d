-- The first year of each phase per event and ward.
SELECT
    calendar_name, municipality,
    min(event_year) FILTER (event_type = 'announcement') AS announcement,
    min(event_year) FILTER (event_type = 'development_start') AS development_start,
    min(event_year) FILTER (event_type = 'development_completion') AS development_completion,
    min(event_year) FILTER (event_type = 'implementation') AS implementation
FROM event_calendar
WHERE municipality IS NOT NULL AND event_year IS NOT NULL
    AND event_type IN ('announcement', 'development_start', 'development_completion', 'implementation')
GROUP BY ALL
