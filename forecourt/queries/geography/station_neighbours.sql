-- needs: station_distances
FROM station_distances WHERE stationcode <> neighbour_code AND distance_km <= 2
