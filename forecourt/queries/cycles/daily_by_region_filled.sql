-- needs: daily_by_region
WITH started AS (
    SELECT stationcode, fueltype, min(report_date) AS first_date FROM known_closes GROUP BY ALL
), station_days AS (
    SELECT
        stationcode,
        fueltype,
        unnest(generate_series(first_date, (SELECT max(report_date) FROM known_closes), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM started
), suburb_closes AS (
    FROM station_days ASOF JOIN known_closes USING (stationcode, fueltype, report_date)
)
SELECT filled.*, coalesce(reported.station_count, 0) AS reported_count
FROM (${suburb_statistics}) AS filled
LEFT JOIN daily_by_region AS reported
    ON reported.report_date = filled.report_date
    AND reported.suburb IS NOT DISTINCT FROM filled.suburb
    AND reported.fueltype = filled.fueltype
