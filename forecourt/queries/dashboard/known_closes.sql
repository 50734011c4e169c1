-- needs: daily_close, stage_stations
SELECT * FROM daily_close JOIN stage_stations USING (stationcode)
