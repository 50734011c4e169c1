-- needs: price_elements
SELECT
    payload_id, position, feed_id, fetched_at, endpoint, stationcode, state, fueltype,
    price_cents_per_litre AS price, lastupdated
FROM price_elements
