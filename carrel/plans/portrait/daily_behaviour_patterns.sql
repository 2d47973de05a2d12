WITH gates AS (
    SELECT user_id, ts::DATE AS day, min(ts) AS first_seen, max(ts) AS last_seen,
        count(*) FILTER (direction = 'in') AS entries,
        sum(epoch_us(next_ts) - epoch_us(ts))
            FILTER (direction = 'in' AND next_direction = 'out' AND next_ts::DATE = ts::DATE) AS inside
    FROM (
        SELECT *, lead(ts) OVER u AS next_ts, lead(direction) OVER u AS next_direction
        FROM passage WINDOW u AS (PARTITION BY user_id ORDER BY ts, record_id)
    )
    GROUP BY ALL
),
seats AS (
    SELECT user_id, day, sum(micros) AS study, count(room) AS areas,
        first(room ORDER BY micros DESC, room) FILTER (room IS NOT NULL) AS main_area
    FROM (SELECT user_id, sit_at::DATE AS day, room, sum(micros) AS micros FROM sit GROUP BY ALL)
    GROUP BY user_id, day
)
SELECT user_id, day, first_seen, last_seen, coalesce(entries, 0) AS entries,
    coalesce(inside, 0) / 60e6 AS inside_minutes,
    coalesce(study, 0) / 60e6 AS study_minutes, coalesce(areas, 0)::INT AS areas, main_area
FROM gates FULL JOIN seats USING (user_id, day)
