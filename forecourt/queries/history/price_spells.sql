-- needs: price_steps
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (price IS DISTINCT FROM previous_price)
            OVER (PARTITION BY stationcode, fueltype ORDER BY last_updated_at) AS spell
    FROM price_steps
), spells AS (
    SELECT stationcode, fueltype, spell, price, min(last_updated_at) AS valid_from, count(*) AS report_count
    FROM numbered
    GROUP BY ALL
)
SELECT
    stationcode, fueltype, valid_from,
    lead(valid_from) OVER series AS valid_to,
    price AS price_cents_per_litre,
    price - lag(price) OVER series AS change_cents,
    report_count
FROM spells
WINDOW series AS (PARTITION BY stationcode, fueltype ORDER BY spell)
