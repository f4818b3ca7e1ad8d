-- The event flags of every ward in the years of its sales and in the forecast years.
WITH ward_years AS (
    SELECT municipality, transaction_year FROM silver_transactions
    UNION
    SELECT municipality, unnest(range(2025, 2031)) FROM (SELECT DISTINCT municipality FROM silver_transactions)
),
phases AS (
    SELECT w.municipality, w.transaction_year, list(coalesce(c.calendar_name || ' ' || c.event_type, '')) AS reached
    FROM ward_years w
    LEFT JOIN event_calendar c ON c.municipality = w.municipality AND c.event_year <= w.transaction_year
    GROUP BY ALL
)
SELECT
    municipality, transaction_year,
    list_contains(reached, 'expo announcement')::BIGINT AS expo_announcement_flag,
    list_contains(reached, 'expo development_start')::BIGINT AS expo_development_start_flag,
    list_contains(reached, 'expo development_completion')::BIGINT AS expo_development_completion_flag,
    list_contains(reached, 'expo implementation')::BIGINT AS expo_implementation_flag,
    list_contains(reached, 'ir announcement')::BIGINT AS ir_announcement_flag,
    list_contains(reached, 'ir development_start')::BIGINT AS ir_development_start_flag,
    list_contains(reached, 'ir development_completion')::BIGINT AS ir_development_completion_flag,
    list_contains(reached, 'ir implementation')::BIGINT AS ir_implementation_flag
FROM phases
