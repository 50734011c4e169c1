-- needs: known_closes
SELECT
    date_trunc('month', report_date)::DATE AS month_start,
    fueltype,
    CASE grouping(state, suburb) WHEN 0 THEN 'suburb' WHEN 1 THEN 'state' ELSE 'all' END AS level,
    state,
    suburb,
    count(*) AS close_count,
    count(DISTINCT stationcode) AS station_count,
    avg(price_cents_per_litre::DOUBLE) AS mean_price,
    median(price_cents_per_litre::DOUBLE) AS median_price,
    min(price_cents_per_litre) AS min_price,
    max(price_cents_per_litre) AS max_price
FROM known_closes
GROUP BY month_start, fueltype, ROLLUP (state, suburb)
