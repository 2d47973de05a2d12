WITH habit AS (
    SELECT user_id, count(*) AS sits, (SELECT count(*) FROM away WHERE user_id = own.user_id) AS breaks,
        (SELECT median(micros) / 60e6 FROM away WHERE user_id = own.user_id) AS median_away_minutes,
        median(micros) / 60e6 AS median_stay_minutes,
        (SELECT room FROM sit WHERE user_id = own.user_id GROUP BY 1 ORDER BY count(room) DESC, 1 LIMIT 1) AS main_room
    FROM sit own GROUP BY user_id
)
SELECT *, sits >= median(sits) OVER () AS frequent,
    coalesce(frequent AND median_away_minutes <= 15, false) AS possible_issue
FROM habit
