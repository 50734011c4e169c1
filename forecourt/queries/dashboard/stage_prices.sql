-- needs: typed_prices
SELECT stationcode::VARCHAR AS stationcode, fueltype, price_cents_per_litre, last_updated_at
FROM typed_prices
WHERE admitted
