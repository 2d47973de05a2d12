WITH piece AS (SELECT * REPLACE (coalesce(room, 'unknown') AS room) FROM sit_hour)
SELECT room, hour_start, count(*) AS sits, count(DISTINCT user_id) AS users, sum(micros) / 3600e6 AS mean_occupancy,
    max((
        SELECT count(*) FROM piece
        WHERE room = own.room AND hour_start = own.hour_start AND since <= own.since AND own.since < till
    )) AS peak_occupancy
FROM piece own GROUP BY room, hour_start
