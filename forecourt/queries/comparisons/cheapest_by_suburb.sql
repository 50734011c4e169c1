-- needs: latest_by_station
SELECT
    suburb, fueltype, stationcode, station_name, brand, price_cents_per_litre, last_updated_at, latitude, longitude,
    count(*) OVER offers AS station_count,
    max(price_cents_per_litre) OVER offers - price_cents_per_litre AS saving_cents
FROM latest_by_station
WHERE suburb IS NOT NULL AND price_cents_per_litre IS NOT NULL
WINDOW offers AS (PARTITION BY suburb, fueltype)
QUALIFY price_cents_per_litre = min(price_cents_per_litre) OVER offers
