-- needs: daily_by_region
WITH totals AS (
    SELECT
        suburb,
        fueltype,
        isodow(report_date)::INTEGER AS weekday,
        count(*) AS day_count,
        (sum(avg_price_cents_per_litre) * 1000000000)::HUGEINT AS total
    FROM daily_by_region
    GROUP BY ALL
)
SELECT
    * EXCLUDE (total),
    ((2 * total + sign(total) * day_count) // (2 * day_count))::DECIMAL(38, 0) * 0.000000001 AS mean_price,
    (rank() OVER (PARTITION BY suburb, fueltype ORDER BY mean_price))::INTEGER AS price_rank
FROM totals
