-- needs: incoming_prices, read_station_payloads
WITH listed AS (
    SELECT DISTINCT ON (code) code AS stationcode, name AS station_name, address
    FROM read_station_payloads
    ORDER BY fetched_at DESC, payload_id DESC, position DESC
)
SELECT stationcode, state, fueltype, amount AS price, lastupdated, synced_at, station_name, address
FROM incoming_prices LEFT JOIN listed USING (stationcode)
