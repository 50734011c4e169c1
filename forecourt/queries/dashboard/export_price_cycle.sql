-- needs: price_cycle
SELECT
    report_date::VARCHAR AS report_date,
    coalesce(suburb, '') AS suburb,
    fueltype,
    regexp_replace(COLUMNS('^(avg|min|max)_price')::VARCHAR, '\.?0+$', ''),
    station_count::VARCHAR AS station_count,
    coalesce(regexp_replace(COLUMNS('^(day_over_day|rolling)_')::VARCHAR, '\.?0+$', ''), '')
FROM price_cycle
