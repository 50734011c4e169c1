-- needs: judged_stations, judged_prices
SELECT
    'fuel_prices' AS source_table, stationcode, fueltype, lastupdated, reason,
    CASE reason WHEN 'bad_fueltype' THEN fueltype WHEN 'bad_time' THEN lastupdated WHEN 'bad_price' THEN price END
        AS bad_value
FROM judged_prices
WHERE reason IS NOT NULL
UNION ALL
SELECT 'fuel_stations', code, NULL, NULL, reason, if(reason = 'bad_state', state, NULL)
FROM judged_stations
WHERE reason IS NOT NULL
