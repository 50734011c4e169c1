-- needs: price_spells, stage_stations
WITH regular AS (
    SELECT stationcode, valid_from, price_cents_per_litre AS base FROM price_spells WHERE fueltype = 'U91'
), matched AS MATERIALIZED (
    SELECT *, price_cents_per_litre - base AS spread
    FROM price_spells ASOF JOIN regular USING (stationcode, valid_from)
)
SELECT
    brand,
    fueltype,
    date_trunc('month', timezone('Australia/Sydney', timezone('UTC', valid_from)))::DATE AS month_start,
    count(*) AS spell_count,
    avg(spread::DOUBLE) AS mean_spread,
    min(spread) AS min_spread,
    max(spread) AS max_spread
FROM matched JOIN stage_stations USING (stationcode)
WHERE fueltype NOT IN ('U91', 'EV') AND price_cents_per_litre BETWEEN 50 AND 400 AND base BETWEEN 50 AND 400
GROUP BY ALL
