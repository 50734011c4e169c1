-- needs: typed_prices, stage_stations
SELECT
    date_trunc('hour', make_timestamp(epoch_us(synced_at))) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (NOT admitted) AS dropped_rows,
    count(*) FILTER (admitted AND price_cents_per_litre IS NULL) AS null_prices,
    count(*) FILTER (admitted AND last_updated_at IS NULL) AS null_times,
    count(*) FILTER (admitted AND known.stationcode IS NULL) AS unknown_stations,
    count(*) FILTER (admitted AND fueltype <> 'EV' AND price_cents_per_litre NOT BETWEEN 50 AND 400) AS out_of_range,
    count(*) FILTER (admitted AND epoch(synced_at) - epoch(last_updated_at) > 86400) AS late_rows,
    count(*) FILTER (admitted AND epoch(last_updated_at) > epoch(synced_at)) AS future_rows
FROM typed_prices LEFT JOIN stage_stations AS known ON known.stationcode = typed_prices.stationcode::VARCHAR
GROUP BY ALL
