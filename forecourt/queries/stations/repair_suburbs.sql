-- needs: stage_stations
WITH split AS (
    SELECT
        stationcode,
        suburb,
        regexp_replace(trim(regexp_replace(upper(address), '[\s\v\x{a0}]+', ' ', 'g'), ' '), ', AU$', '') AS text,
        regexp_extract(
            text,
            '^(.*) (?:NSW|TAS|ACT|NEW SOUTH WALES|TASMANIA|AUSTRALIAN CAPITAL TERRITORY) (\d{4})$',
            ['head', 'digits']
        ) AS part,
        nullif(part['digits'], '') AS digits,
        rtrim(part['head'], ', ') AS place,
        CASE WHEN contains(place, ',') THEN trim(string_split(place, ',')[-1], ' ') END AS after_comma
    FROM stage_stations
), looked_up AS (
    SELECT
        *,
        (
            SELECT arg_max(other.after_comma, length(other.after_comma))
            FROM split AS other
            WHERE other.digits = own.digits AND ends_with(' ' || own.place, ' ' || other.after_comma)
        ) AS ending
    FROM split AS own
)
SELECT
    stationcode,
    suburb,
    coalesce(after_comma, ending) AS clean_suburb,
    CASE WHEN after_comma IS NOT NULL THEN 'comma' WHEN ending IS NOT NULL THEN 'lookup' ELSE 'none' END AS method
FROM looked_up
