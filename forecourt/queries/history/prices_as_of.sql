-- needs: stage_prices, stage_stations
WITH known AS (
    SELECT *, timezone('Australia/Sydney', timezone('UTC', last_updated_at)) AS local_time
    FROM stage_prices SEMI JOIN stage_stations USING (stationcode)
), cut_offs AS (
    SELECT unnest(generate_series(date_trunc('month', min(local_time)), max(local_time), INTERVAL 1 MONTH)) AS cut_off
    FROM known
)
SELECT DISTINCT ON (cut_off, stationcode, fueltype) cut_off::DATE AS as_of_date, known.* EXCLUDE (local_time)
FROM cut_offs JOIN known ON local_time < cut_off
ORDER BY last_updated_at DESC, price_cents_per_litre DESC NULLS LAST
