-- needs: latest_by_station
WITH aged AS (
    SELECT *, (SELECT epoch(max(synced_at)) FROM fuel_prices) - epoch(last_updated_at) AS age FROM latest_by_station
)
SELECT
    stationcode, fueltype, price_cents_per_litre, last_updated_at, brand, suburb,
    floor(age / 86400)::BIGINT AS age_days,
    stationcode NOT IN (SELECT stationcode FROM aged WHERE age <= 30 * 86400) AS station_silent
FROM aged
WHERE age > 30 * 86400
