-- needs: station_neighbours
WITH RECURSIVE reached (stationcode, origin) AS (
    SELECT stationcode, stationcode FROM located_stations
    UNION
    SELECT neighbour_code, origin FROM reached JOIN station_neighbours USING (stationcode) WHERE origin < neighbour_code
), members AS (
    SELECT stationcode, brand, min(origin) AS market_id
    FROM reached JOIN located_stations USING (stationcode)
    GROUP BY ALL
)
SELECT stationcode, market_id, count(*) OVER market AS market_size, count(DISTINCT brand) OVER market AS market_brands
FROM members
WINDOW market AS (PARTITION BY market_id)
