-- needs: typed_prices, known_fuels
SELECT
    stationcode, state, fueltype, price, lastupdated, synced_at,
    CASE
        WHEN stationcode IS NULL THEN 'no_code'
        WHEN fueltype IN (FROM known_fuels) IS NOT TRUE THEN 'bad_fueltype'
        WHEN last_updated_at IS NULL THEN 'bad_time'
        WHEN price_cents_per_litre IS NULL THEN 'bad_price'
    END AS reason
FROM typed_prices
