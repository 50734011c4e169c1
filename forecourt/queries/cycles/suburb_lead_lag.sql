-- needs: plausible_days
WITH market AS (
    SELECT fueltype, report_date, sum(avg_price_cents_per_litre * station_count)::DOUBLE / sum(station_count) AS price
    FROM plausible_days
    GROUP BY fueltype, report_date
), lags AS (
    SELECT
        suburb,
        fueltype,
        (own.report_date - market.report_date)::INTEGER AS lag_days,
        corr(own.price, market.price) AS correlation,
        count(*) AS pair_count
    FROM plausible_days AS own JOIN market USING (fueltype)
    WHERE lag_days BETWEEN -7 AND 7
    GROUP BY ALL
    HAVING pair_count >= 30 AND min(own.price) < max(own.price) AND max(market.price) - min(market.price) > 1e-12
)
SELECT DISTINCT ON (suburb, fueltype) * FROM lags ORDER BY round(correlation, 6) DESC, abs(lag_days), lag_days
