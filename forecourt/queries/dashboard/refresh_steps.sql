-- needs: quality_report
-- One refresh of an empty location.
WITH outputs (phase, step, row_count) AS (
    SELECT 1, 'stage_stations', count(*) FROM stage_stations
    UNION ALL SELECT 1, 'stage_prices', count(*) FROM stage_prices
    UNION ALL SELECT 2, 'latest_by_station', count(*) FROM latest_by_station
    UNION ALL SELECT 2, 'daily_by_region', count(*) FROM daily_by_region
    UNION ALL SELECT 2, 'price_cycle', count(*) FROM price_cycle
    UNION ALL SELECT 3, 'export_current_by_station', count(*) FROM latest_by_station
    UNION ALL SELECT 3, 'export_price_cycle', count(*) FROM price_cycle
), checked AS (
    SELECT
        phase, step, row_count,
        count(*) FILTER (status = 'error') AS errors,
        count(*) FILTER (status = 'warn') AS warnings
    FROM outputs LEFT JOIN quality_report ON table_name = step
    GROUP BY ALL
), gated AS (
    SELECT *, coalesce(phase > min(phase) FILTER (errors > 0) OVER (), false) AS skipped FROM checked
)
SELECT
    step,
    CASE WHEN skipped THEN 'skipped' WHEN errors > 0 THEN 'error' ELSE 'ok' END AS status,
    if(skipped, 0, errors) AS errors,
    if(skipped, 0, warnings) AS warnings,
    if(skipped, NULL, row_count) AS row_count
FROM gated
