-- needs: accepted_stations, accepted_prices
-- Accepted rows fail no blocking check unless the tables are empty, and then so is the export.
WITH fuel_stations AS (FROM accepted_stations), fuel_prices AS (FROM accepted_prices)
FROM (${export_price_cycle})
