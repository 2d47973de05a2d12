SELECT *, visits / sum(visits) OVER (PARTITION BY user_id) AS share,
    share / (sum(visits) OVER (PARTITION BY column_name) / sum(visits) OVER ()) AS lift
FROM (
    SELECT user_id, column_name, count(*) AS visits
    FROM visit JOIN article USING (article_id) WHERE user_id IS NOT NULL GROUP BY ALL
)
