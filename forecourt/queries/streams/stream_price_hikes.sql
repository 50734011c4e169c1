-- needs: price_steps
SELECT stationcode, fueltype, last_updated_at AS hiked_at, price AS price_cents_per_litre, previous_at, previous_price
FROM price_steps
WHERE fueltype <> 'EV' AND price - previous_price >= 10 AND price <= 400 AND previous_price >= 50
