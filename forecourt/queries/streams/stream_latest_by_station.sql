-- needs: latest_by_station
FROM latest_by_station
