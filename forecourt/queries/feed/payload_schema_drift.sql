-- needs: response_elements
WITH documented (source_table, field, json_type) AS (
    SELECT 'price_payloads', unnest(['stationcode', 'price']), 'number'
    UNION ALL SELECT 'price_payloads', unnest(['state', 'fueltype', 'lastupdated']), 'string'
    UNION ALL SELECT 'reference_payloads', 'location', 'object'
    UNION ALL SELECT 'reference_payloads', unnest(['brandid', 'stationid', 'brand', 'code', 'name', 'address', 'state']), 'string'
), elements AS (
    SELECT *, CASE WHEN json_type(item) = 'OBJECT' THEN item::MAP(VARCHAR, JSON) END AS members FROM response_elements
), sent AS (
    SELECT source_table, payload_id, fetched_at, unnest(map_keys(members)) AS field, unnest(map_values(members)) AS value
    FROM elements
    UNION ALL
    SELECT source_table, payload_id, fetched_at, NULL, item FROM elements WHERE members IS NULL
), sightings AS (
    SELECT
        * EXCLUDE (value),
        lower(coalesce(json_type(value), 'null')).replace('varchar', 'string').regexp_replace('u?bigint|double', 'number')
            AS json_type
    FROM sent
    UNION ALL
    SELECT source_table, payload_id, fetched_at, field, 'missing'
    FROM elements JOIN documented USING (source_table)
    WHERE NOT map_contains(members, field)
)
SELECT
    source_table, field, json_type,
    documented.field IS NOT NULL AS as_documented,
    count(*) AS element_count,
    count(DISTINCT payload_id) AS payload_count,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM sightings LEFT JOIN documented USING (source_table, field, json_type)
GROUP BY ALL
