-- needs: stage_prices
SELECT
    stationcode, fueltype, last_updated_at,
    count(*) AS row_count,
    min(price_cents_per_litre) AS min_price,
    max(price_cents_per_litre) AS max_price
FROM stage_prices
GROUP BY ALL
HAVING row_count > 1
