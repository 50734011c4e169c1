-- The daily statistics of suburb_closes. The mean is taken in whole billionths, to round it exactly.
WITH totals AS (
    SELECT
        report_date, suburb, fueltype,
        (sum(price_cents_per_litre) * 1000000000)::HUGEINT AS total,
        min(price_cents_per_litre) AS lowest,
        max(price_cents_per_litre) AS highest,
        count(*) AS n
    FROM suburb_closes
    GROUP BY ALL
)
SELECT
    report_date, suburb, fueltype,
    ((2 * total + sign(total) * n) // (2 * n))::DECIMAL(38, 0) * 0.000000001 AS avg_price_cents_per_litre,
    lowest AS min_price_cents_per_litre,
    highest AS max_price_cents_per_litre,
    n AS station_count
FROM totals
