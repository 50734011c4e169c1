-- needs: response_elements
WITH fuel_prices AS (
    SELECT
        payload_id, position, feed_id, fetched_at, endpoint,
        code AS stationcode,
        item ->> 'state' AS state,
        item ->> 'fueltype' AS fueltype,
        item ->> 'price' AS price,
        item ->> 'lastupdated' AS lastupdated
    FROM response_elements
    WHERE source_table = 'price_payloads'
)
FROM (${typed_prices})
