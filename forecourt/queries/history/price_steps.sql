-- needs: usable_reports
-- One report per moment, with the report before it.
WITH moments AS (
    SELECT stationcode, fueltype, last_updated_at, max(price_cents_per_litre) AS price FROM usable_reports GROUP BY ALL
)
SELECT *, lag(last_updated_at) OVER series AS previous_at, lag(price) OVER series AS previous_price
FROM moments
WINDOW series AS (PARTITION BY stationcode, fueltype ORDER BY last_updated_at)
