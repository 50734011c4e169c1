-- needs: opened_responses
WITH elements AS (
    SELECT
        source_table, payload_id, feed_id, fetched_at, endpoint,
        (generate_subscripts(items, 1) - 1)::INTEGER AS position,
        unnest(items) AS item
    FROM opened_responses
), coded AS (
    SELECT *, json_extract(item, if(source_table = 'price_payloads', '$.stationcode', '$.code')) AS given FROM elements
)
SELECT *, CASE WHEN regexp_full_match(given, '-?\d+|"\d+"') THEN try_cast(given ->> '$' AS BIGINT) END AS code
FROM coded
