SELECT article_id, column_name, heat, heat / nullif(max(heat) OVER (PARTITION BY column_name), 0) AS relative_heat,
    visits_last_week, visits_week_before, visits_last_week / nullif(visits_week_before, 0) AS trend
FROM article JOIN (
    SELECT article_id, sum(weight * 0.5 ^ (epoch(TIMESTAMP '2025-06-02' - ts) / 86400 / 7)) AS heat,
        count(*) FILTER (ts >= '2025-05-26') AS visits_last_week,
        count(*) FILTER (ts >= '2025-05-19' AND ts < '2025-05-26') AS visits_week_before
    FROM visit WHERE ts < '2025-06-02' GROUP BY article_id
) USING (article_id)
