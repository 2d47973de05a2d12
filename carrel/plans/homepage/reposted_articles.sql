WITH RECURSIVE shingle AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS size
    FROM (
        SELECT DISTINCT article_id,
            unnest([concat_ws(' ', terms[i], terms[i + 1], terms[i + 2]) FOR i IN range(1, len(terms) - 1)]) AS triple
        FROM article_text WHERE part = 'content'
    )
),
alike AS (
    SELECT a.article_id, b.article_id AS other FROM shingle a JOIN shingle b USING (triple)
    GROUP BY a.article_id, b.article_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT article_id AS origin, article_id FROM articles
    UNION SELECT origin, other FROM reached JOIN alike USING (article_id)
)
SELECT article_id, min(origin) AS story_id, count(*) AS story_size, article_id <> story_id AS is_repost
FROM reached GROUP BY article_id
