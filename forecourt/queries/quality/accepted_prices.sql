-- needs: judged_prices
SELECT * EXCLUDE (reason) FROM judged_prices WHERE reason IS NULL
