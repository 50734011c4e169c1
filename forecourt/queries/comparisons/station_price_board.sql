-- needs: latest_by_station, known_fuels
WITH board AS (
    SELECT stationcode, map(list(fueltype), list(price_cents_per_litre)) AS price, max(last_updated_at) AS newest
    FROM latest_by_station SEMI JOIN known_fuels USING (fueltype)
    GROUP BY ALL
)
SELECT
    stationcode, station_name, brand, suburb,
    price['U91'] AS u91, price['P95'] AS p95, price['P98'] AS p98, price['E10'] AS e10, price['E85'] AS e85,
    price['DL'] AS dl, price['PDL'] AS pdl, price['B20'] AS b20, price['LPG'] AS lpg, price['EV'] AS ev,
    newest AS last_updated_at
FROM stage_stations LEFT JOIN board USING (stationcode)
