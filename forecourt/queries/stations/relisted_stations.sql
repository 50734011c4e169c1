-- needs: station_neighbours, stage_prices
WITH periods AS (
    SELECT
        stationcode,
        lower(regexp_replace(address, '[^A-Za-z0-9]', '', 'g')) AS bare_address,
        min(last_updated_at) AS first_at,
        max(last_updated_at) AS last_at
    FROM stage_prices JOIN stage_stations USING (stationcode)
    GROUP BY ALL
)
SELECT
    old.stationcode AS old_stationcode,
    new.stationcode AS new_stationcode,
    distance_km,
    old.last_at AS old_last_at,
    new.first_at AS new_first_at,
    coalesce(old.bare_address = new.bare_address, false) AS same_address
FROM station_neighbours AS pair
JOIN periods AS old ON old.stationcode = pair.stationcode
JOIN periods AS new ON new.stationcode = pair.neighbour_code
WHERE distance_km <= 0.1 AND old.last_at < new.first_at
