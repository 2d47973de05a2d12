WITH history AS (FROM book_loan WHERE user_id IS NOT NULL AND borrowed_at < '2025-03-03'),
relevant AS (SELECT DISTINCT user_id, book_id, 1 AS hit FROM book_loan ANTI JOIN history USING (user_id, book_id)),
judged AS (
    FROM (SELECT user_id, count(*) AS wanted FROM relevant GROUP BY user_id) JOIN (
        SELECT user_id, category AS favourite FROM history GROUP BY user_id, category
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
    ) USING (user_id)
),
report AS (FROM unnest(['popular', 'favourite_category']) AS methods(method), unnest([5, 10]) AS cutoffs(k)),
listed AS (
    SELECT method, k, user_id, book_id, wanted,
        row_number() OVER (PARTITION BY method, k, user_id ORDER BY borrowers DESC, book_id) AS place
    FROM report CROSS JOIN judged
    CROSS JOIN (SELECT book_id, category, count(DISTINCT user_id) AS borrowers FROM history GROUP BY ALL)
    ANTI JOIN history USING (user_id, book_id)
    WHERE method = 'popular' OR category = favourite QUALIFY place <= k
)
SELECT method, k, (SELECT count(*) FROM judged) AS users,
    coalesce(sum(hit / k), 0) / (SELECT nullif(count(*), 0) FROM judged) AS precision_at_k,
    coalesce(sum(hit / wanted), 0) / (SELECT nullif(count(*), 0) FROM judged) AS recall_at_k,
    coalesce(sum(hit / log2(place + 1) / list_sum([1 / log2(i + 2) FOR i IN range(least(k, wanted))])), 0)
        / (SELECT nullif(count(*), 0) FROM judged) AS ndcg_at_k,
    count(DISTINCT book_id) / (SELECT nullif(count(*), 0) FROM books) AS coverage
FROM report LEFT JOIN listed USING (method, k) LEFT JOIN relevant USING (user_id, book_id)
GROUP BY method, k
