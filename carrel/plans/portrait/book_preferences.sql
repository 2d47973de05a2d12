SELECT user_id, facet, label, count(*) AS loan_count, count(DISTINCT book_id) AS titles,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id, facet) AS share,
    row_number() OVER (PARTITION BY user_id, facet ORDER BY count(*) DESC, label)::INT AS rank
FROM book_loan UNPIVOT (label FOR facet IN (doc_type, language))
WHERE user_id IS NOT NULL
GROUP BY user_id, facet, label
