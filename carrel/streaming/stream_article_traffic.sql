SELECT time_bucket(INTERVAL 30 MINUTE, ts) - to_minutes(back) AS window_start,
    coalesce(column_name, 'unknown') AS column_name, count(*) AS visits, sum(weight)::BIGINT AS heat
FROM visit LEFT JOIN article USING (article_id) CROSS JOIN unnest([0, 30]) AS shifts(back)
WHERE logged_at <= ts + INTERVAL 24 HOUR GROUP BY 1, 2
