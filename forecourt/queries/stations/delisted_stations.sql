-- needs: sync_stations, stage_prices
WITH current_lists AS (
    SELECT DISTINCT ON (feed_id) payload_id
    FROM opened_responses
    WHERE source_table = 'reference_payloads' AND status = 'ok'
    ORDER BY fetched_at DESC, payload_id DESC
), listed AS (
    SELECT code FROM read_station_payloads JOIN current_lists USING (payload_id)
)
SELECT
    code::VARCHAR AS stationcode,
    name AS station_name,
    brand,
    (SELECT max(fetched_at) FROM read_station_payloads AS seen WHERE seen.code = gone.code) AS last_listed_at,
    (SELECT max(last_updated_at) FROM stage_prices AS priced WHERE priced.stationcode = gone.code::VARCHAR)
        AS last_price_at
FROM sync_stations AS gone ANTI JOIN listed USING (code)
WHERE code IS NOT NULL
