-- Every raw price row, with its price and time parsed and whether staging admits it.
SELECT
    *,
    CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(regexp_extract(price, '\S+') AS DECIMAL(38, 9))
    END AS price_cents_per_litre,
    CASE WHEN regexp_full_match(lastupdated, '\s*\d\d?/\d\d?/\d{4}\s+\d\d?:\d\d?:[0-5]?\d\s*')
        AND NOT contains(lastupdated, '/0000')
        THEN try_strptime(trim(regexp_replace(lastupdated, '\s+', ' ', 'g')), '%d/%m/%Y %H:%M:%S')
    END AS last_updated_at,
    coalesce(stationcode IS NOT NULL AND fueltype <> '' AND lastupdated <> '', false) AS admitted
FROM fuel_prices
