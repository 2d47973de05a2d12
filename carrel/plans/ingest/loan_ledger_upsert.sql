WITH winner AS (
    SELECT * FROM loan_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) = 1
),
applied AS (
    SELECT winner.*, if(loans.loan_id IS NULL, 'inserted', 'updated') AS origin
    FROM winner LEFT JOIN loans ON winner.loan_id = loans.loan_id
    WHERE loans.loan_id IS NULL OR changed_at > updated_at
)
SELECT *, 'kept' AS origin FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM applied)
UNION ALL
SELECT loan_id, user_id, book_id, borrowed_at, due_at, returned_at, renewals, changed_at, origin
FROM applied WHERE op = 'upsert'
