-- needs: opened_responses
WITH timed AS (
    SELECT
        feed_id,
        fetched_at::DATE AS call_date,
        date_trunc('month', fetched_at)::DATE AS month_start,
        count(*) OVER (PARTITION BY feed_id, date_trunc('minute', fetched_at)) AS that_minute
    FROM opened_responses
)
SELECT
    feed_id,
    month_start,
    count(*) AS calls,
    calls * day(last_day(month_start)) / (max(call_date) - min(call_date) + 1) AS projected_calls,
    max(that_minute) AS busiest_minute_calls,
    projected_calls > 2500 OR busiest_minute_calls > 5 AS over_allowance
FROM timed
GROUP BY feed_id, month_start
