-- needs: price_spells
WITH dates AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS midnight FROM usable_reports
), days AS (
    SELECT
        midnight::DATE AS report_date,
        epoch(timezone('Australia/Sydney', midnight)) AS day_start,
        epoch(timezone('Australia/Sydney', midnight + INTERVAL 1 DAY)) AS day_end
    FROM dates
), spells AS (
    SELECT *, epoch(valid_from) AS spell_start, coalesce(epoch(valid_to), 1e18) AS spell_end FROM price_spells
), pieces AS (
    SELECT *, least(spell_end, day_end) - greatest(spell_start, day_start) AS seconds
    FROM spells JOIN days ON spell_start < day_end AND spell_end > day_start
)
SELECT
    stationcode, fueltype, report_date,
    sum(price_cents_per_litre::DOUBLE * seconds) / sum(seconds) AS weighted_price,
    sum(seconds)::BIGINT AS covered_seconds,
    count(*) AS spell_count
FROM pieces
GROUP BY ALL
