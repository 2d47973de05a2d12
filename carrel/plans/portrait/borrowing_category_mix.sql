WITH mix AS (
    SELECT user_id, len(borrowed) AS loan_count,
        [len([b FOR b IN borrowed IF b = c]) / len(borrowed) FOR c IN listed] AS shares
    FROM (
        SELECT user_id, list(category) AS borrowed,
            (SELECT list_sort(list(DISTINCT coalesce(doc_type, 'unknown'))) FROM book) AS listed
        FROM book_loan WHERE user_id IS NOT NULL GROUP BY user_id
    )
)
SELECT *, len([p FOR p IN shares IF p > 0])::INT AS categories,
    list_sum([-p * ln(p) FOR p IN shares IF p > 0]) AS entropy
FROM mix
