-- needs: daily_by_region
WITH framed_days AS (
    SELECT
        *,
        max(avg_price_cents_per_litre)
            OVER (series RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous,
        list(avg_price_cents_per_litre) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS week,
        list(avg_price_cents_per_litre) OVER (series RANGE INTERVAL 13 DAYS PRECEDING) AS fortnight
    FROM daily_by_region
    WINDOW series AS (PARTITION BY suburb, fueltype ORDER BY report_date)
)
FROM (${cycle_measures})
