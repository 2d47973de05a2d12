WITH normed AS (SELECT *, sqrt(sum(strength ^ 2) OVER (PARTITION BY book_id)) AS norm FROM rating),
neighbour AS (
    SELECT a.book_id AS own, b.book_id, sum(a.strength * b.strength) / (a.norm * b.norm) AS similarity
    FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id, a.norm, b.norm
    QUALIFY row_number() OVER (PARTITION BY a.book_id ORDER BY round(similarity, 9) DESC, b.book_id) <= 20
),
scored AS (
    SELECT user_id, neighbour.book_id, sum(similarity * strength) AS score, count(*) AS supporting_books
    FROM rating JOIN neighbour ON rating.book_id = own GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, book_id)::INT AS rank,
    book_id, score, supporting_books
FROM scored ANTI JOIN rating USING (user_id, book_id) QUALIFY rank <= 10
