-- needs: response_elements
SELECT
    payload_id, position, feed_id, fetched_at,
    item ->> 'brandid' AS brandid,
    item ->> 'stationid' AS stationid,
    item ->> 'brand' AS brand,
    code,
    item ->> 'name' AS name,
    item ->> 'address' AS address,
    nullif((item -> 'location')::VARCHAR, 'null') AS location,
    item ->> 'state' AS state
FROM response_elements
WHERE source_table = 'reference_payloads'
