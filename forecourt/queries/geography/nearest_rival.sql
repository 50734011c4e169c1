-- needs: located_stations
SELECT DISTINCT ON (here.stationcode)
    here.stationcode,
    here.brand,
    there.stationcode AS rival_code,
    there.brand AS rival_brand,
    CASE WHEN rival_code IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
        sin(radians(there.latitude - here.latitude) / 2) ** 2
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
        * sin(radians(there.longitude - here.longitude) / 2) ** 2
    ))) END AS distance_km
FROM located_stations AS here LEFT JOIN located_stations AS there ON there.brand <> here.brand
WHERE here.brand IS NOT NULL
ORDER BY round(distance_km, 6), rival_code
