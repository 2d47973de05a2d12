WITH counted AS (FROM visit JOIN article USING (article_id) WHERE ts < '2025-06-02'),
hot AS (SELECT column_name, article_id, count(*) AS heat FROM counted WHERE ts >= '2025-05-05' GROUP BY ALL),
favourite AS (
    SELECT user_id, column_name, row_number() OVER (
        PARTITION BY user_id ORDER BY coalesce(own, 0) DESC, coalesce(column_heat, 0) DESC, column_name
    )::INT AS column_rank
    FROM patrons CROSS JOIN (SELECT DISTINCT column_name FROM article)
    LEFT JOIN (SELECT user_id, column_name, count(*) AS own FROM counted GROUP BY ALL) USING (user_id, column_name)
    LEFT JOIN (SELECT column_name, sum(heat) AS column_heat FROM hot GROUP BY ALL) USING (column_name)
    QUALIFY column_rank <= 3
)
SELECT user_id, column_rank,
    row_number() OVER (PARTITION BY user_id, column_rank ORDER BY heat DESC, article_id)::INT AS article_rank,
    column_name, article_id, heat
FROM favourite JOIN hot USING (column_name) ANTI JOIN counted USING (user_id, article_id)
QUALIFY article_rank <= 3
