WITH counted AS (
    SELECT user_id, column_name, coalesce(college, 'unknown') AS college, coalesce(identity, 'unknown') AS identity,
        count(*) OVER (PARTITION BY column_name) / count(*) OVER () AS column_share
    FROM visit JOIN article USING (article_id) JOIN patron USING (user_id)
)
SELECT dimension, reader_group, column_name, count(*) AS visits, count(DISTINCT user_id) AS readers,
    count(*) / sum(count(*)) OVER g AS share, share / column_share AS lift,
    row_number() OVER (g ORDER BY count(*) DESC, column_name)::INT AS rank
FROM counted UNPIVOT (reader_group FOR dimension IN (college, identity))
GROUP BY dimension, reader_group, column_name, column_share
WINDOW g AS (PARTITION BY dimension, reader_group)
