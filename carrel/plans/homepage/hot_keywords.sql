WITH title_term AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT DISTINCT article_id, unnest(terms) AS term FROM article_text WHERE part = 'title')
),
weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, term, count(*) AS visits,
        count(DISTINCT article_id) AS article_count,
            visits * ln(((SELECT count(*) FROM articles) + 1) / (df + 1)) AS score
    FROM visit JOIN title_term USING (article_id) GROUP BY week_start, term, df
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY round(score, 9) DESC, term)::INT AS rank,
    term, visits, article_count, score
FROM weekly QUALIFY rank <= 20
