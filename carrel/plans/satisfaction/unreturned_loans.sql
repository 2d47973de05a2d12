SELECT loan_id, user_id, book_id, title, doc_type, (DATE '2025-06-02' - borrowed_at::DATE)::INT AS days_out,
    if(due_at IS NULL, NULL, greatest(DATE '2025-06-02' - due_at::DATE, 0))::INT AS overdue_days,
    CASE WHEN due_at IS NULL THEN 'no_due_date' WHEN overdue_days > 0 THEN 'overdue' ELSE 'on_loan' END AS status
FROM loans LEFT JOIN book USING (book_id)
WHERE borrowed_at < '2025-06-02' AND coalesce(returned_at, 'infinity') >= '2025-06-02'
