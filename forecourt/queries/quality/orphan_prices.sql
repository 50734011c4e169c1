-- needs: stage_prices, stage_stations
SELECT
    stationcode,
    fueltype,
    count(*) AS row_count,
    min(orphan.last_updated_at) AS first_updated_at,
    max(orphan.last_updated_at) AS last_updated_at,
    first(
        orphan.price_cents_per_litre ORDER BY orphan.last_updated_at DESC, orphan.price_cents_per_litre DESC NULLS LAST
    ) FILTER (orphan.last_updated_at IS NOT NULL) AS price_cents_per_litre
FROM stage_prices AS orphan ANTI JOIN stage_stations USING (stationcode)
GROUP BY stationcode, fueltype
