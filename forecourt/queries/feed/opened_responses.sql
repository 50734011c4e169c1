-- Each distinct response of either kind, with its status and, if that is 'ok', its list.
WITH landed AS (
    SELECT 'price_payloads' AS source_table, '$.prices' AS path, * FROM price_payloads
    UNION ALL BY NAME
    SELECT 'reference_payloads' AS source_table, '$.stations.items' AS path, * FROM reference_payloads
), judged AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
        CASE
            WHEN body IS NULL OR trim(body, ' ') = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(body, path) = 'ARRAY' THEN 'ok'
            ELSE 'no_list'
        END AS status
    FROM (SELECT *, count(*) AS copies FROM landed GROUP BY ALL)
)
SELECT *, CASE WHEN status = 'ok' THEN json_extract(body, path)::JSON[] END AS items
FROM judged
