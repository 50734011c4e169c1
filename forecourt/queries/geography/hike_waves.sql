-- needs: stream_price_hikes, station_distances
WITH RECURSIVE hikes AS MATERIALIZED (
    SELECT stationcode, fueltype, hiked_at, brand, row_number() OVER (ORDER BY hiked_at, stationcode, fueltype) AS hike
    FROM stream_price_hikes JOIN located_stations USING (stationcode)
), links AS MATERIALIZED (
    SELECT one.hike, other.hike AS linked
    FROM hikes AS one
    JOIN station_distances AS pair ON pair.stationcode = one.stationcode AND distance_km <= 2
    JOIN hikes AS other ON other.stationcode = pair.neighbour_code AND other.fueltype = one.fueltype
    WHERE abs(date_diff('second', one.hiked_at, other.hiked_at)) <= 86400
), reached (hike, origin) AS (
    SELECT hike, hike FROM links GROUP BY hike HAVING min(linked) = hike
    UNION
    SELECT linked, origin FROM reached JOIN links USING (hike) WHERE origin < linked
)
SELECT
    fueltype,
    first(stationcode ORDER BY hike) AS first_stationcode,
    min(hiked_at) AS started_at,
    max(hiked_at) AS ended_at,
    first(brand ORDER BY hike) AS first_brand,
    count(*) AS hike_count,
    count(DISTINCT stationcode) AS station_count
FROM hikes JOIN (SELECT hike, min(origin) AS wave FROM reached GROUP BY hike) USING (hike)
GROUP BY fueltype, wave
