-- needs: daily_by_region
WITH framed_days AS (
    SELECT
        *,
        list(avg_price_cents_per_litre)
            OVER (PARTITION BY suburb, fueltype ORDER BY report_date ROWS 13 PRECEDING) AS fortnight,
        fortnight[-7:] AS week,
        fortnight[-2] AS previous
    FROM daily_by_region
)
SELECT * EXCLUDE (days_in_7, days_in_14) FROM (${cycle_measures})
