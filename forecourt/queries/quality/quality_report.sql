-- needs: check_accepted_values, check_accepted_range, check_unique
WITH nulls AS (
    SELECT 'stage_stations' AS table_name, count(*) - count(COLUMNS('stationcode|station_name|state'))
    FROM stage_stations
    UNION ALL BY NAME
    SELECT 'stage_prices' AS table_name, count(*) - count(COLUMNS(*)) FROM stage_prices
    UNION ALL BY NAME
    SELECT 'latest_by_station' AS table_name, count(*) - count(COLUMNS('stationcode|fueltype|price|updated'))
    FROM latest_by_station
    UNION ALL BY NAME
    SELECT 'daily_by_region' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (suburb))) FROM daily_by_region
    UNION ALL BY NAME
    SELECT 'price_cycle' AS table_name, count(*) - count(COLUMNS('report_date|fueltype|^avg_price')) FROM price_cycle
), key_counts (table_name, n) AS (
    SELECT 'latest_by_station', count(*) FROM latest_by_station GROUP BY stationcode, fueltype
    UNION ALL SELECT 'daily_by_region', count(*) FROM daily_by_region GROUP BY report_date, suburb, fueltype
    UNION ALL SELECT 'price_cycle', count(*) FROM price_cycle GROUP BY report_date, suburb, fueltype
    UNION ALL SELECT unnest(['latest_by_station', 'daily_by_region', 'price_cycle']), 0
), ranged (table_name, column_name) AS (
    VALUES ('latest_by_station', 'price_cents_per_litre'), ('daily_by_region', 'avg_price_cents_per_litre')
), results AS (
    SELECT table_name, 'not_null' AS check_name, column_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT table_name, 'accepted_values', if(table_name = 'stage_stations', 'state', 'fueltype'), count(value)
    FROM nulls LEFT JOIN check_accepted_values USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'stage_stations', 'unique', 'stationcode', count(*) FROM check_unique WHERE column_name = 'stationcode'
    UNION ALL
    SELECT table_name, 'unique_combination', '*', count(*) FILTER (n > 1) FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT table_name, 'has_rows', '*', (sum(n) = 0)::BIGINT FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT table_name, 'accepted_range', column_name, count(value)
    FROM ranged LEFT JOIN check_accepted_range USING (table_name)
    GROUP BY ALL
)
SELECT
    *,
    if(check_name = 'accepted_range', 'warn', 'error') AS severity,
    if(failures = 0, 'pass', severity) AS status
FROM results
