-- needs: stage_stations
WITH counts AS (
    SELECT
        state,
        CASE
            WHEN suburb IS NOT NULL THEN 'parsed'
            WHEN address IS NULL OR trim(address, ' ') = '' THEN 'missing'
            WHEN rtrim(address, ' ') LIKE '%, AU' THEN 'trailing_country'
            WHEN regexp_matches(address, 'NEW SOUTH WALES|TASMANIA|AUSTRALIAN CAPITAL TERRITORY')
                THEN 'state_spelled_out'
            WHEN contains(address, ',') THEN 'other'
            WHEN address[1] BETWEEN '0' AND '9' THEN 'no_comma'
            ELSE 'no_street'
        END AS outcome,
        count(*) AS station_count
    FROM stage_stations
    GROUP BY ALL
)
SELECT *, station_count / sum(station_count) OVER (PARTITION BY state) AS share FROM counts
