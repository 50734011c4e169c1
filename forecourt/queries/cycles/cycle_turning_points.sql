-- needs: daily_by_region
SELECT
    report_date, suburb, fueltype,
    CASE
        WHEN price < min(price) OVER week_before AND price <= min(price) OVER week_after THEN 'trough'
        WHEN price > max(price) OVER week_before AND price >= max(price) OVER week_after THEN 'peak'
    END AS kind,
    avg_price_cents_per_litre
FROM (SELECT *, avg_price_cents_per_litre AS price, report_date - DATE '1970-01-01' AS day FROM daily_by_region)
WINDOW
    week_before AS (PARTITION BY suburb, fueltype ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
    week_after AS (PARTITION BY suburb, fueltype ORDER BY day RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
QUALIFY kind IS NOT NULL
