-- needs: read_station_payloads
WITH incoming AS (
    SELECT DISTINCT ON (code) brandid, stationid, brand, code, name, address, location, state
    FROM read_station_payloads
    WHERE code IS NOT NULL
    ORDER BY fetched_at DESC, payload_id DESC, position DESC
)
FROM incoming
UNION ALL BY NAME
FROM fuel_stations ANTI JOIN incoming USING (code)
