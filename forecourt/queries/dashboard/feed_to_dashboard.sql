-- needs: sync_stations, synced_price_log
WITH fuel_stations AS (FROM sync_stations), fuel_prices AS (FROM synced_price_log)
FROM (${accepted_export})
