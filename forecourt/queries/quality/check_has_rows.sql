-- needs: latest_by_station, price_cycle
WITH sizes (table_name, row_count) AS (
    SELECT 'latest_by_station', count(*) FROM latest_by_station
    UNION ALL SELECT 'daily_by_region', count(*) FROM daily_by_region
    UNION ALL SELECT 'price_cycle', count(*) FROM price_cycle
)
SELECT *, row_count = 0 AS failed FROM sizes
