-- needs: stage_stations
SELECT column_name, value, count(*) AS row_count
FROM stage_stations UNPIVOT (value FOR column_name IN (stationcode, address, station_name))
GROUP BY ALL
HAVING row_count > 1
