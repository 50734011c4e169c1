-- needs: known_closes
WITH fates AS (
    SELECT
        fueltype,
        CASE
            WHEN NOT admitted THEN 'not_admitted'
            WHEN last_updated_at IS NULL THEN 'bad_time'
            WHEN price_cents_per_litre IS NULL THEN 'bad_price'
            WHEN stationcode::VARCHAR NOT IN (SELECT stationcode FROM stage_stations) THEN 'unknown_station'
        END AS fate,
        (SELECT count(*) FROM known_closes WHERE known_closes.fueltype = typed_prices.fueltype) AS closes
    FROM typed_prices
)
SELECT
    fueltype,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'not_admitted') AS not_admitted,
    count(*) FILTER (fate = 'bad_time') AS bad_time,
    count(*) FILTER (fate = 'bad_price') AS bad_price,
    count(*) FILTER (fate = 'unknown_station') AS unknown_station,
    count(*) FILTER (fate IS NULL) - closes AS superseded,
    closes AS counted
FROM fates
GROUP BY fueltype, closes
