WITH counted AS (
    SELECT user_id, book_id, category AS doc_type, (month(borrowed_at) NOT BETWEEN 2 AND 7)::INT AS autumn,
        0.5 ^ ((DATE '2025-06-02' - borrowed_at::DATE) / 180) AS weight
    FROM book_loan WHERE borrowed_at < '2025-06-02'
),
boosted AS (
    SELECT doc_type,
        least(2, greatest(0.5, coalesce(avg(autumn) / nullif((SELECT avg(autumn) FROM counted), 0), 1))) AS boost
    FROM counted GROUP BY doc_type
),
scored AS (
    SELECT user_id, book_id, doc_type, boost, interest * boost * popularity AS score
    FROM (
        SELECT user_id, doc_type, sum(weight) / sum(sum(weight)) OVER (PARTITION BY user_id) AS interest
        FROM counted WHERE user_id IS NOT NULL GROUP BY user_id, doc_type
    )
    JOIN (SELECT doc_type, book_id, sum(weight) AS popularity FROM counted GROUP BY ALL) USING (doc_type)
    JOIN boosted USING (doc_type)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, book_id)::INT AS rank,
    book_id, doc_type, boost, score
FROM scored ANTI JOIN counted USING (user_id, book_id) WHERE score > 0 QUALIFY rank <= 10
