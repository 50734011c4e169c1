-- needs: latest_by_station
WITH reports AS (
    SELECT 'stage_prices' AS table_name, * FROM stage_prices
    UNION ALL
    SELECT 'latest_by_station', stationcode, fueltype, price_cents_per_litre, last_updated_at FROM latest_by_station
), cells AS (
    SELECT
        *,
        unnest(['stationcode', 'fueltype', 'price_cents_per_litre', 'last_updated_at']) AS column_name,
        unnest([stationcode, fueltype, price_cents_per_litre::VARCHAR, last_updated_at::VARCHAR]) AS cell
    FROM reports
    UNION ALL BY NAME
    SELECT
        'stage_stations' AS table_name,
        stationcode,
        unnest(['stationcode', 'station_name', 'state']) AS column_name,
        unnest([stationcode, station_name, state]) AS cell
    FROM stage_stations
)
SELECT table_name, column_name, stationcode, fueltype, price_cents_per_litre, last_updated_at
FROM cells
WHERE cell IS NULL
