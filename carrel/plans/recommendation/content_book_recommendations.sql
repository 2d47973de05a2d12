WITH feature AS (
    SELECT book_id, facet, label, sqrt(count(*) OVER (PARTITION BY book_id)) AS book_norm
    FROM book UNPIVOT (label FOR facet IN (doc_type, language, subject))
),
profile AS (
    SELECT user_id, facet, label, sum(strength) AS weight,
        sqrt(sum(sum(strength) ^ 2) OVER (PARTITION BY user_id)) AS user_norm
    FROM rating JOIN feature USING (book_id) GROUP BY user_id, facet, label
),
scored AS (
    SELECT user_id, book_id, sum(weight) / (user_norm * book_norm) AS score
    FROM profile JOIN feature USING (facet, label) GROUP BY user_id, book_id, user_norm, book_norm
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, coalesce(lent, 0) DESC, book_id)::INT
        AS rank,
    book_id, score
FROM scored ANTI JOIN rating USING (user_id, book_id)
LEFT JOIN (SELECT book_id, count(*) AS lent FROM loans GROUP BY book_id) USING (book_id)
QUALIFY rank <= 10
