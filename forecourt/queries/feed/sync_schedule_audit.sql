-- needs: opened_responses
WITH calls AS (
    SELECT *, fetched_at::DATE AS sync_date, endpoint = 'snapshot' AND status = 'ok' AS good_snapshot
    FROM opened_responses
    WHERE source_table = 'price_payloads'
), scheduled AS (
    SELECT *, if(bool_or(good_snapshot) OVER earlier_that_day, 'delta', 'snapshot') AS expected
    FROM calls
    WINDOW earlier_that_day AS (
        PARTITION BY feed_id, sync_date ORDER BY fetched_at, payload_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    feed_id,
    sync_date,
    count(*) AS calls,
    count(*) FILTER (status <> 'ok') AS failed_calls,
    count(*) FILTER (endpoint <> expected) AS off_schedule_calls,
    min(fetched_at) FILTER (good_snapshot) AS first_snapshot_at
FROM scheduled
GROUP BY ALL
