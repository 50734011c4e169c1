-- The rows of framed_days with the exact change from their column previous.
WITH billionths AS (
    SELECT
        *,
        avg_price_cents_per_litre - previous AS change,
        (change * 1000000000)::HUGEINT * 1000000000 * sign(previous) AS dividend,
        nullif((abs(previous) * 1000000000)::HUGEINT, 0) AS divisor
    FROM framed_days
)
SELECT
    report_date, suburb, fueltype, COLUMNS('^(avg|min|max)_price'), station_count,
    change AS day_over_day_change_cents_per_litre,
    ((2 * dividend + sign(dividend) * divisor) // (2 * divisor))::DECIMAL(38, 0) * 0.000000001
        AS day_over_day_pct_change,
    list_min(week) AS rolling_7day_min_price_cents_per_litre,
    list_max(week) AS rolling_7day_max_price_cents_per_litre,
    list_min(fortnight) AS rolling_14day_min_price_cents_per_litre,
    list_max(fortnight) AS rolling_14day_max_price_cents_per_litre,
    len(week) AS days_in_7,
    len(fortnight) AS days_in_14
FROM billionths
