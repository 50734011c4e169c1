-- needs: latest_by_station, sync_stations, synced_price_log
WITH merged AS (
    WITH fuel_stations AS (FROM sync_stations), fuel_prices AS (FROM synced_price_log)
    FROM (${latest_by_station})
)
SELECT
    merged.*,
    CASE
        WHEN earlier.stationcode IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS change_type,
    earlier.price_cents_per_litre AS previous_price
FROM merged LEFT JOIN latest_by_station AS earlier
    ON earlier.stationcode = merged.stationcode AND earlier.fueltype = merged.fueltype
