-- needs: price_elements
SELECT
    *,
    row_number() OVER (PARTITION BY stationcode, fueltype, lastupdated ORDER BY fetched_at, payload_id, position) AS nth
FROM price_elements
WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL AND lastupdated IS NOT NULL
