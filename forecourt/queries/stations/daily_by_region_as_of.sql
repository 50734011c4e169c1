-- needs: synced_price_log, station_history, stage_stations
WITH closes AS (
    WITH fuel_prices AS (FROM synced_price_log)
    FROM (${daily_close})
), places AS (
    SELECT stationcode, version, valid_from, suburb FROM station_history
    UNION ALL
    SELECT stationcode, 0, TIMESTAMP '-infinity', suburb FROM stage_stations
), suburb_closes AS (
    SELECT DISTINCT ON (stationcode, fueltype, report_date) *
    FROM closes JOIN places USING (stationcode)
    WHERE valid_from <= last_updated_at
    ORDER BY version DESC
)
FROM (${suburb_statistics})
