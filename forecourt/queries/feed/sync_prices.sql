-- needs: synced_price_log
WITH fuel_prices AS (FROM synced_price_log)
SELECT stationcode, state, fueltype, price_cents_per_litre AS price, lastupdated, synced_at
FROM (${typed_prices})
