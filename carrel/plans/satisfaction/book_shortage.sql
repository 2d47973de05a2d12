WITH counted AS (
    SELECT *, coalesce(returned_at, 'infinity') AS back
    FROM book_loan WHERE borrowed_at < '2025-06-02' AND back > borrowed_at
),
measured AS (
    SELECT book_id, category AS doc_type, copies, count(*) AS loan_count,
        count(*) FILTER (back >= '2025-06-02') AS unreturned,
        count(*) FILTER (back >= '2025-06-02' AND due_at < '2025-06-02') AS overdue,
        max((
            SELECT count(*) FROM counted
            WHERE book_id = own.book_id AND borrowed_at <= own.borrowed_at AND own.borrowed_at < back
        )) AS peak_out
    FROM counted own GROUP BY book_id, category, copies
)
SELECT *, greatest(peak_out - copies, 0) AS extra_copies, peak_out / copies + overdue / loan_count AS shortage_index,
    row_number() OVER (PARTITION BY doc_type ORDER BY round(shortage_index, 9) DESC, book_id)::INT AS rank
FROM measured
