-- needs: stage_prices
WITH gaps AS (
    SELECT *, date_diff('second', lag(last_updated_at) OVER in_order, last_updated_at) AS gap
    FROM stage_prices
    WHERE last_updated_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY stationcode ORDER BY last_updated_at)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 72 * 3600) OVER (PARTITION BY stationcode ORDER BY last_updated_at) AS session
    FROM gaps
)
SELECT stationcode, min(last_updated_at) AS session_start, max(last_updated_at) AS session_end, count(*) AS report_count
FROM numbered
GROUP BY stationcode, session
