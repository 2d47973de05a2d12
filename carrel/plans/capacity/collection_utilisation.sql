SELECT coalesce(doc_type, 'unknown') AS doc_type, coalesce(language, 'unknown') AS language, count(*) AS titles,
    sum(book.copies)::BIGINT AS copies, coalesce(sum(len(users)), 0)::BIGINT AS loan_count,
    list_unique(flatten(list(users)))::BIGINT AS borrowers, count(*) - count(users) AS never_borrowed,
    never_borrowed / titles AS never_borrowed_share, loan_count / titles AS loans_per_title,
    loan_count / sum(book.copies) AS loans_per_copy
FROM book LEFT JOIN (SELECT book_id, list(user_id) AS users FROM loans GROUP BY book_id) USING (book_id)
GROUP BY 1, 2
