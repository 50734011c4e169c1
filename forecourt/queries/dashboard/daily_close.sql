-- needs: usable_reports
SELECT DISTINCT ON (stationcode, fueltype, report_date)
    stationcode, fueltype, report_date, price_cents_per_litre, last_updated_at
FROM usable_reports
ORDER BY last_updated_at DESC, price_cents_per_litre DESC
