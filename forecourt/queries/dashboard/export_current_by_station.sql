-- needs: latest_by_station
SELECT
    stationcode,
    fueltype,
    coalesce(regexp_replace(price_cents_per_litre::VARCHAR, '\.?0+$', ''), '') AS price_cents_per_litre,
    strftime(last_updated_at, '%Y-%m-%d %H:%M:%S+00:00') AS last_updated_at,
    coalesce(COLUMNS('^(station_name|brand|address|suburb|postcode|state)$'), ''),
    latitude,
    longitude
FROM latest_by_station
