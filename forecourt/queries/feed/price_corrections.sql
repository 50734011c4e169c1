-- needs: keyed_price_elements, typed_prices
WITH versions AS (FROM keyed_price_elements UNION ALL BY NAME SELECT *, 0 AS nth FROM typed_prices)
SELECT
    payload_id, position, fetched_at, stationcode, fueltype, lastupdated,
    lag(price_cents_per_litre) OVER same_key AS old_price,
    price_cents_per_litre AS new_price
FROM versions
WINDOW same_key AS (PARTITION BY stationcode, fueltype, lastupdated ORDER BY nth)
QUALIFY row_number() OVER same_key > 1 AND old_price IS DISTINCT FROM new_price
