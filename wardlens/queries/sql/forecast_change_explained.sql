-- The terms whose contribution to a property's forecast differs between 2025 and 2026.
SELECT *, contribution_after - contribution_before AS contribution_change
FROM (
    SELECT
        id, term,
        coalesce(sum(score) FILTER (forecast_year = 2025), 0) AS contribution_before,
        coalesce(sum(score) FILTER (forecast_year = 2026), 0) AS contribution_after
    FROM recursive_forecast_cells
    GROUP BY ALL
)
WHERE contribution_after <> contribution_before
