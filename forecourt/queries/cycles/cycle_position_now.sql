-- needs: price_cycle, cycle_spans
WITH newest AS (
    SELECT DISTINCT ON (suburb, fueltype)
        *,
        rolling_14day_min_price_cents_per_litre AS low,
        rolling_14day_max_price_cents_per_litre AS high
    FROM price_cycle
    ORDER BY report_date DESC
), troughs AS (
    SELECT suburb, fueltype, max(report_date) AS last_trough_date
    FROM cycle_turning_points
    WHERE kind = 'trough'
    GROUP BY ALL
), lengths AS (
    SELECT suburb, fueltype, median(length_days) AS usual_cycle_days FROM cycle_spans GROUP BY ALL
)
SELECT
    newest.suburb, newest.fueltype, report_date, avg_price_cents_per_litre,
    (avg_price_cents_per_litre - low)::DOUBLE / nullif(high - low, 0)::DOUBLE AS range_position,
    last_trough_date,
    (report_date - last_trough_date)::INTEGER AS days_since_trough,
    usual_cycle_days
FROM newest
LEFT JOIN troughs ON troughs.suburb IS NOT DISTINCT FROM newest.suburb AND troughs.fueltype = newest.fueltype
LEFT JOIN lengths ON lengths.suburb IS NOT DISTINCT FROM newest.suburb AND lengths.fueltype = newest.fueltype
