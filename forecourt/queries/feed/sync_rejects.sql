-- needs: response_elements
SELECT source_table, payload_id, position, feed_id, fetched_at, 'no_key' AS reason
FROM response_elements
WHERE code IS NULL
    OR source_table = 'price_payloads' AND ((item ->> 'fueltype') IS NULL OR (item ->> 'lastupdated') IS NULL)
UNION ALL
SELECT source_table, payload_id, NULL, feed_id, fetched_at, status FROM opened_responses WHERE status <> 'ok'
