-- needs: cycle_turning_points
SELECT DISTINCT ON (report_date, suburb, fueltype)
    report_date, suburb, fueltype, avg_price_cents_per_litre, holiday_date, holiday_name,
    (holiday_date - report_date)::INTEGER AS days_to_holiday
FROM cycle_turning_points LEFT JOIN public_holidays ON state = 'NSW' AND holiday_date IS NOT NULL
WHERE kind = 'trough'
ORDER BY abs(days_to_holiday), holiday_date DESC, holiday_name NULLS LAST
