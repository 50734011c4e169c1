-- needs: located_stations
-- The haversine distance of the pairs close enough in latitude to be within 5 km, a station and itself included.
SELECT
    here.stationcode,
    there.stationcode AS neighbour_code,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(there.latitude - here.latitude) / 2) ** 2
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
        * sin(radians(there.longitude - here.longitude) / 2) ** 2
    ))) AS distance_km,
    coalesce(here.brand = there.brand, false) AS same_brand
FROM located_stations AS here JOIN located_stations AS there
    ON there.latitude BETWEEN here.latitude - 0.05 AND here.latitude + 0.05
