-- needs: opened_responses
WITH good AS MATERIALIZED (
    FROM opened_responses WHERE source_table = 'reference_payloads' AND status = 'ok'
), lists AS (
    SELECT fetched_at, payload_id, 'brands' AS list_name, 'name' AS field, body -> '$.brands.items[*]' AS items
    FROM good
    UNION ALL
    SELECT fetched_at, payload_id, 'fueltypes', 'code', body -> '$.fueltypes.items[*]' FROM good
), listed AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS position, unnest(items) AS item FROM lists
)
SELECT
    list_name,
    item ->> 'state' AS state,
    item ->> field AS entry,
    last(item ->> 'name' ORDER BY fetched_at, payload_id, position) AS display_name,
    min(fetched_at) AS first_seen_at,
    max(fetched_at) AS last_seen_at
FROM listed
WHERE entry IS NOT NULL
GROUP BY ALL
