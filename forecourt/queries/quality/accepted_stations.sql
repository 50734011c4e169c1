-- needs: judged_stations
SELECT * EXCLUDE (reason) FROM judged_stations WHERE reason IS NULL
