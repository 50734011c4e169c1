-- needs: cycle_turning_points
WITH troughs AS (
    SELECT
        suburb,
        fueltype,
        report_date AS start_date,
        lead(report_date) OVER (PARTITION BY suburb, fueltype ORDER BY report_date) AS end_date,
        (end_date - start_date)::INTEGER AS length_days,
        avg_price_cents_per_litre AS trough_price
    FROM cycle_turning_points
    WHERE kind = 'trough'
)
SELECT DISTINCT ON (troughs.suburb, troughs.fueltype, start_date)
    troughs.*,
    report_date AS peak_date,
    avg_price_cents_per_litre AS peak_price,
    peak_price - trough_price AS amplitude,
    (peak_date - start_date)::INTEGER AS rise_days
FROM troughs JOIN daily_by_region AS daily
    ON daily.suburb IS NOT DISTINCT FROM troughs.suburb AND daily.fueltype = troughs.fueltype
    AND report_date >= start_date AND report_date < end_date
ORDER BY peak_price DESC, peak_date
