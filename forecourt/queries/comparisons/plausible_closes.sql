-- needs: known_closes
SELECT *, price_cents_per_litre::DOUBLE AS price
FROM known_closes
WHERE fueltype <> 'EV' AND price_cents_per_litre BETWEEN 50 AND 400
