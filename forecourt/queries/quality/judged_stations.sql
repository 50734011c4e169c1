SELECT
    *,
    CASE
        WHEN code IS NULL THEN 'no_code'
        WHEN name IS NULL THEN 'no_name'
        WHEN state IN ('NSW', 'TAS', 'ACT') IS NOT TRUE THEN 'bad_state'
    END AS reason
FROM fuel_stations
