SELECT user_id, room, sits, micros / 60e6 AS minutes, sits / sum(sits) OVER u AS sit_share,
    micros / sum(micros) OVER u AS minute_share, row_number() OVER (u ORDER BY sits DESC, room)::INT AS rank_by_sits,
    row_number() OVER (u ORDER BY micros DESC, room)::INT AS rank_by_minutes
FROM (SELECT user_id, room, count(*) AS sits, sum(micros) AS micros FROM sit WHERE room IS NOT NULL GROUP BY ALL)
WINDOW u AS (PARTITION BY user_id)
