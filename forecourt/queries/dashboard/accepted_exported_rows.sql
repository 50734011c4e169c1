-- needs: accepted_stations, accepted_prices
WITH fuel_stations AS (FROM accepted_stations), fuel_prices AS (FROM accepted_prices)
FROM (${exported_rows})
