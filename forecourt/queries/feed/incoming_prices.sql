-- needs: keyed_price_elements
SELECT
    stationcode,
    last(state ORDER BY nth) AS state,
    fueltype,
    last(price ORDER BY nth) AS price,
    lastupdated,
    min(fetched_at) AS synced_at,
    last(price_cents_per_litre ORDER BY nth) AS amount
FROM keyed_price_elements
GROUP BY stationcode, fueltype, lastupdated
