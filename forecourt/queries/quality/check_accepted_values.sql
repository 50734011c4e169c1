-- needs: latest_by_station, price_cycle, known_fuels
WITH fuels AS (
    SELECT 'stage_prices' AS table_name, fueltype FROM stage_prices
    UNION ALL SELECT 'latest_by_station', fueltype FROM latest_by_station
    UNION ALL SELECT 'daily_by_region', fueltype FROM daily_by_region
    UNION ALL SELECT 'price_cycle', fueltype FROM price_cycle
)
SELECT table_name, 'fueltype' AS column_name, fueltype AS value, count(*) AS row_count
FROM fuels
WHERE fueltype NOT IN (FROM known_fuels)
GROUP BY ALL
UNION ALL
SELECT 'stage_stations', 'state', state, count(*)
FROM stage_stations
WHERE state NOT IN ('NSW', 'TAS', 'ACT')
GROUP BY ALL
