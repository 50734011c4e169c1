-- needs: stage_prices
SELECT *, timezone('Australia/Sydney', timezone('UTC', last_updated_at))::DATE AS report_date
FROM stage_prices
WHERE last_updated_at IS NOT NULL AND price_cents_per_litre IS NOT NULL
