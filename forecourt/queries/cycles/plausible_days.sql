-- needs: daily_by_region
SELECT *, avg_price_cents_per_litre::DOUBLE AS price
FROM daily_by_region
WHERE fueltype <> 'EV' AND min_price_cents_per_litre >= 50 AND max_price_cents_per_litre <= 400
