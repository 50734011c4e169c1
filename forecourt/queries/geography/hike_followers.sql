-- needs: stream_price_hikes, station_neighbours
WITH hikes AS (
    SELECT *, count(*) OVER (PARTITION BY stationcode, fueltype) AS leader_hikes FROM stream_price_hikes
), followed AS (
    SELECT
        leader.stationcode AS leader_code,
        follower.stationcode AS follower_code,
        leader.fueltype,
        leader.leader_hikes,
        leader.hiked_at,
        min(date_diff('second', leader.hiked_at, follower.hiked_at)) AS delay
    FROM hikes AS leader
    JOIN station_neighbours AS pair ON pair.stationcode = leader.stationcode
    JOIN hikes AS follower ON follower.stationcode = pair.neighbour_code AND follower.fueltype = leader.fueltype
    WHERE follower.hiked_at > leader.hiked_at AND follower.hiked_at <= leader.hiked_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT leader_code, follower_code, fueltype, leader_hikes, count(*) AS followed_hikes, avg(delay) AS mean_delay_seconds
FROM followed
GROUP BY ALL
