-- needs: accepted_stations, accepted_prices, refresh_steps
WITH first_run AS (
    WITH fuel_stations AS (FROM accepted_stations), fuel_prices AS (FROM accepted_prices)
    FROM (${refresh_steps})
)
SELECT 1 AS run, * FROM first_run
UNION ALL
SELECT 2, step, second.status, second.errors, second.warnings, coalesce(second.row_count, first_run.row_count)
FROM refresh_steps AS second JOIN first_run USING (step)
