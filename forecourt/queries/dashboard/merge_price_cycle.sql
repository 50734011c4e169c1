-- needs: price_cycle, sync_stations, synced_price_log
WITH merged AS (
    WITH fuel_stations AS (FROM sync_stations), fuel_prices AS (FROM synced_price_log)
    FROM (${price_cycle})
), differing AS (
    SELECT *, 'inserted' AS side FROM (FROM merged EXCEPT FROM price_cycle)
    UNION ALL
    SELECT *, 'deleted' FROM (FROM price_cycle EXCEPT FROM merged)
)
SELECT * EXCLUDE (side), if(count(*) OVER same_key = 2, 'updated', side) AS change_type
FROM differing
WINDOW same_key AS (PARTITION BY report_date, suburb, fueltype)
QUALIFY side = 'inserted' OR change_type = 'deleted'
