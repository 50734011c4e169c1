-- needs: latest_by_station, daily_by_region
WITH checked (table_name, stationcode, report_date, suburb, fueltype, value) AS (
    SELECT 'latest_by_station', stationcode, NULL, suburb, fueltype, price_cents_per_litre FROM latest_by_station
    UNION ALL
    SELECT 'daily_by_region', NULL, report_date, suburb, fueltype, avg_price_cents_per_litre FROM daily_by_region
)
FROM checked
WHERE fueltype <> 'EV' AND value NOT BETWEEN 50 AND 400
