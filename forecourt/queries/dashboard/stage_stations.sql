WITH coordinates AS (
    SELECT
        *,
        CASE WHEN json_valid(location) THEN try_cast(location ->> '$.latitude' AS DOUBLE) END AS north,
        CASE WHEN json_valid(location) THEN try_cast(location ->> '$.longitude' AS DOUBLE) END AS east
    FROM fuel_stations
)
SELECT
    code::VARCHAR AS stationcode,
    brand,
    name AS station_name,
    address,
    state,
    nullif(regexp_extract(address, ',\s*(.+?)\s+(?:NSW|TAS|ACT)\s+\d{4}\s*$', 1), '') AS suburb,
    nullif(regexp_extract(address, '(\d{4})\s*$', 1), '') AS postcode,
    CASE WHEN isfinite(north) THEN north END AS latitude,
    CASE WHEN isfinite(east) THEN east END AS longitude
FROM coordinates
WHERE code IS NOT NULL
