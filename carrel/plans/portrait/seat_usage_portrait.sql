SELECT user_id, count(*) AS sits, sum(micros) / 60e6 AS total_minutes, avg(micros) / 60e6 AS mean_minutes,
    median(micros) / 60e6 AS median_minutes, max(micros) / 60e6 AS max_minutes,
    count(*) / ((date_trunc('week', max(sit_at))::DATE - date_trunc('week', min(sit_at))::DATE) / 7 + 1)
        AS sits_per_week,
    coalesce(any_value(ranked)[:3], []) AS top_rooms
FROM sit LEFT JOIN (
    SELECT user_id, list(room ORDER BY uses DESC, room) AS ranked
    FROM (SELECT user_id, room, count(*) AS uses FROM sit WHERE room IS NOT NULL GROUP BY ALL) GROUP BY user_id
) USING (user_id)
GROUP BY user_id
