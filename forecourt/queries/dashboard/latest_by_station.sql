-- needs: stage_prices, stage_stations
SELECT DISTINCT ON (stationcode, fueltype)
    stage_prices.*, station_name, brand, address, suburb, postcode, state, latitude, longitude
FROM stage_prices JOIN stage_stations USING (stationcode)
WHERE last_updated_at IS NOT NULL
ORDER BY last_updated_at DESC, price_cents_per_litre DESC NULLS LAST
