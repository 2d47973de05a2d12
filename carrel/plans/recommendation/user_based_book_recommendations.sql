WITH normed AS (SELECT *, sqrt(sum(strength ^ 2) OVER (PARTITION BY user_id)) AS norm FROM rating),
neighbour AS (
    SELECT a.user_id, b.user_id AS other, sum(a.strength * b.strength) / (a.norm * b.norm) AS similarity
    FROM normed a JOIN normed b ON a.book_id = b.book_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.norm, b.norm
    QUALIFY row_number() OVER (PARTITION BY a.user_id ORDER BY round(similarity, 9) DESC, b.user_id) <= 20
),
scored AS (
    SELECT neighbour.user_id, book_id, sum(similarity * strength) AS score, count(*) AS supporting_users
    FROM neighbour JOIN rating ON rating.user_id = other GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, book_id)::INT AS rank,
    book_id, score, supporting_users
FROM scored ANTI JOIN rating USING (user_id, book_id) QUALIFY rank <= 10
