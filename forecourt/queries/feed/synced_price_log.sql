-- needs: incoming_prices
WITH earlier AS (SELECT * REPLACE (make_timestamp(epoch_us(synced_at)) AS synced_at) FROM fuel_prices)
SELECT stationcode, new.state, fueltype, new.price, lastupdated, coalesce(earlier.synced_at, new.synced_at) AS synced_at
FROM incoming_prices AS new LEFT JOIN earlier USING (stationcode, fueltype, lastupdated)
UNION ALL BY NAME
FROM earlier ANTI JOIN incoming_prices USING (stationcode, fueltype, lastupdated)
