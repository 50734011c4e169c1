-- needs: latest_by_station, station_distances
WITH offers AS (
    SELECT stationcode, fueltype, price_cents_per_litre AS price
    FROM latest_by_station
    WHERE price IS NOT NULL AND (fueltype = 'EV' OR price BETWEEN 50 AND 400)
)
SELECT DISTINCT ON (own.stationcode, own.fueltype)
    own.stationcode,
    own.fueltype,
    own.price AS price_cents_per_litre,
    count(*) OVER (PARTITION BY own.stationcode, own.fueltype) AS candidate_count,
    other.stationcode AS cheapest_code,
    other.price AS cheapest_price,
    distance_km,
    own.price - other.price AS saving_cents
FROM offers AS own
JOIN station_distances AS pair ON pair.stationcode = own.stationcode AND distance_km <= 5
JOIN offers AS other ON other.stationcode = pair.neighbour_code AND other.fueltype = own.fueltype
ORDER BY other.price, other.stationcode <> own.stationcode, other.stationcode
