-- needs: plausible_closes
WITH compared AS (
    SELECT
        own.brand, fueltype, own.stationcode, report_date, own.price,
        avg(rival.price) AS rival_mean,
        min(rival.price) AS rival_lowest
    FROM plausible_closes AS own JOIN plausible_closes AS rival USING (suburb, fueltype, report_date)
    WHERE own.brand <> rival.brand
    GROUP BY ALL
)
SELECT
    brand,
    fueltype,
    count(*) AS close_count,
    count(DISTINCT stationcode) AS station_count,
    avg(price - rival_mean) AS mean_premium,
    avg((price <= rival_lowest)::INTEGER) AS cheapest_share
FROM compared
GROUP BY ALL
