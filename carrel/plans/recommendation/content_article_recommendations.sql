WITH vector AS (
    SELECT article_id, term, score / sqrt(sum(score ^ 2) OVER (PARTITION BY article_id)) AS weight
    FROM (FROM keyword QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY round(score, 9) DESC, term) <= 10)
    WHERE score > 0
),
seen AS (SELECT DISTINCT user_id, article_id FROM visit WHERE user_id IS NOT NULL),
profile AS (
    SELECT user_id, term, sum(weight) / sqrt(sum(sum(weight) ^ 2) OVER (PARTITION BY user_id)) AS interest
    FROM seen JOIN vector USING (article_id) GROUP BY user_id, term
),
scored AS (
    SELECT user_id, article_id, sum(interest * weight) AS score FROM profile JOIN vector USING (term) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, article_id)::INT AS rank,
    article_id, score
FROM scored ANTI JOIN seen USING (user_id, article_id) QUALIFY rank <= 5
