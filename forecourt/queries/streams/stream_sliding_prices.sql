-- needs: usable_reports, stage_stations
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, last_updated_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM usable_reports JOIN stage_stations USING (stationcode)
)
SELECT
    window_start, state, fueltype,
    count(*) AS report_count,
    avg(price_cents_per_litre::DOUBLE) AS mean_price,
    min(price_cents_per_litre) AS min_price,
    max(price_cents_per_litre) AS max_price
FROM windowed
GROUP BY ALL
