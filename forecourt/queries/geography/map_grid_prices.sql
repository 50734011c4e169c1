-- needs: latest_by_station, located_stations
WITH zoomed AS (
    SELECT *, unnest([1, 8, 64]) AS cells_per_degree
    FROM latest_by_station SEMI JOIN located_stations USING (stationcode)
    WHERE price_cents_per_litre IS NOT NULL
)
SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::INTEGER AS cell_y,
    floor(longitude * cells_per_degree)::INTEGER AS cell_x,
    fueltype,
    count(*) AS station_count,
    avg(price_cents_per_litre::DOUBLE) AS mean_price,
    min(price_cents_per_litre) AS min_price,
    max(price_cents_per_litre) AS max_price,
    first(stationcode ORDER BY price_cents_per_litre, stationcode) AS cheapest_code
FROM zoomed
GROUP BY ALL
