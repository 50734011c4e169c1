-- needs: keyed_price_elements
WITH debuts AS (
    FROM keyed_price_elements ANTI JOIN fuel_prices USING (stationcode, fueltype, lastupdated)
    WHERE nth = 1 AND endpoint = 'snapshot'
)
SELECT
    stationcode, fueltype, lastupdated, last_updated_at, debuts.feed_id, debuts.payload_id, debuts.fetched_at,
    count(*) AS deltas_passed
FROM debuts JOIN opened_responses AS passed
    ON passed.feed_id = debuts.feed_id AND passed.fetched_at > last_updated_at AND passed.fetched_at < debuts.fetched_at
WHERE passed.endpoint = 'delta' AND passed.status = 'ok'
GROUP BY ALL
