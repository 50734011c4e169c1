-- needs: plausible_days
WITH lags AS (
    SELECT
        early.suburb,
        early.fueltype,
        (late.report_date - early.report_date)::INTEGER AS period_days,
        corr(early.price, late.price) AS correlation,
        count(*) AS pair_count
    FROM plausible_days AS early JOIN plausible_days AS late
        ON late.suburb IS NOT DISTINCT FROM early.suburb AND late.fueltype = early.fueltype
    WHERE period_days BETWEEN 7 AND 45
    GROUP BY ALL
    HAVING pair_count >= 30 AND min(early.price) < max(early.price) AND min(late.price) < max(late.price)
)
SELECT DISTINCT ON (suburb, fueltype) * FROM lags ORDER BY round(correlation, 6) DESC, period_days
