-- needs: price_spells, stage_stations
SELECT
    brand,
    fueltype,
    hour(timezone('Australia/Sydney', timezone('UTC', valid_from)))::INTEGER AS local_hour,
    count(*) FILTER (change_cents > 0) AS rises,
    count(*) FILTER (change_cents < 0) AS cuts,
    median(change_cents::DOUBLE) FILTER (change_cents > 0) AS median_rise,
    median(-change_cents::DOUBLE) FILTER (change_cents < 0) AS median_cut
FROM price_spells JOIN stage_stations USING (stationcode)
WHERE change_cents IS NOT NULL
GROUP BY ALL
