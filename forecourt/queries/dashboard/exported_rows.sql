-- needs: export_current_by_station, export_price_cycle, quality_report
-- Both exports of one refresh, each row as its key and its cells; nothing if a check errs.
FROM (
    SELECT 'current_by_station' AS export_name, [stationcode, fueltype] AS key, to_json(cells)::VARCHAR AS cells
    FROM export_current_by_station AS cells
    UNION ALL
    SELECT 'price_cycle', [report_date, suburb, fueltype], to_json(cells)::VARCHAR
    FROM export_price_cycle AS cells
)
WHERE NOT EXISTS (FROM quality_report WHERE status = 'error')
