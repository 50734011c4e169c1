-- needs: known_closes
WITH started AS (
    SELECT stationcode, state, min(report_date) AS first_date FROM known_closes GROUP BY ALL
), station_days AS (
    SELECT
        stationcode,
        state,
        unnest(generate_series(first_date, (SELECT max(report_date) FROM known_closes), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM started
), reported AS (
    SELECT DISTINCT stationcode, report_date, true AS reporting FROM known_closes
)
SELECT
    state,
    report_date,
    count(reporting) AS reporting_stations,
    count(*) AS started_stations,
    count(reporting) / count(*) AS coverage
FROM station_days LEFT JOIN reported USING (stationcode, report_date)
GROUP BY ALL
