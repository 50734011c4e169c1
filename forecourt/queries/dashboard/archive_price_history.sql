-- needs: stage_prices
SELECT
    coalesce(strftime(last_updated_at, '%Y-%m'), 'unknown') AS event_month,
    count(*) AS row_count,
    count(price_cents_per_litre) AS priced_rows,
    count(DISTINCT stationcode) AS station_count,
    min(last_updated_at) AS first_at,
    max(last_updated_at) AS last_at
FROM stage_prices
GROUP BY ALL
