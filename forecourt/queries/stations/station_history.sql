-- needs: read_station_payloads
WITH mentions AS (
    SELECT DISTINCT ON (code, payload_id) *, code || '/' || payload_id AS mention
    FROM read_station_payloads
    WHERE code IS NOT NULL
    ORDER BY position DESC
), typed AS (
    WITH fuel_stations AS (SELECT * REPLACE (mention AS code) FROM mentions)
    FROM (${stage_stations})
), sightings AS (
    SELECT
        typed.* REPLACE (code::VARCHAR AS stationcode), fetched_at, payload_id,
        (typed.brand, station_name, typed.address, typed.state, latitude, longitude) AS tracked
    FROM typed JOIN mentions ON mention = typed.stationcode
), changes AS (
    FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY stationcode ORDER BY fetched_at, payload_id)
)
SELECT
    stationcode,
    (row_number() OVER in_order)::INTEGER AS version,
    fetched_at AS valid_from,
    lead(fetched_at) OVER in_order AS valid_to,
    brand, station_name, address, state, suburb, postcode, latitude, longitude
FROM changes
WINDOW in_order AS (PARTITION BY stationcode ORDER BY fetched_at, payload_id)
