WITH counted AS (
    SELECT term, coalesce(college, 'unknown') AS college, coalesce(identity, 'unknown') AS identity,
        count(*) OVER (PARTITION BY term) / count(*) OVER () AS term_share
    FROM visit JOIN patron USING (user_id)
    JOIN (SELECT DISTINCT article_id, unnest(terms) AS term FROM article_text WHERE part = 'title') USING (article_id)
),
scored AS (
    SELECT dimension, reader_group, term, count(*) AS visits,
        count(*) / sum(count(*)) OVER (PARTITION BY dimension, reader_group) AS share, share / term_share AS lift,
        visits * ln(lift) AS score
    FROM counted UNPIVOT (reader_group FOR dimension IN (college, identity))
    GROUP BY dimension, reader_group, term, term_share
)
SELECT *, row_number() OVER (PARTITION BY dimension, reader_group ORDER BY round(score, 9) DESC, term)::INT AS rank
FROM scored WHERE round(score, 9) > 0 QUALIFY rank <= 10
