SELECT table_name, sha256(outer_key || unhex(sha256(inner_key || encode(user_id::VARCHAR)))) AS pseudo_id,
    count(*) AS row_count, min(ts) AS first_time, max(ts) AS last_time
FROM demo_key, (
    SELECT 'entry_records' AS table_name, user_id, ts FROM entry_records
    UNION ALL SELECT 'seat_records', user_id, sit_at FROM seat_records
    UNION ALL SELECT 'loans', user_id, borrowed_at FROM loans
    UNION ALL SELECT 'access_log', user_id, ts FROM access_log
    UNION ALL SELECT 'patrons', user_id, NULL FROM patrons
)
WHERE user_id IS NOT NULL GROUP BY table_name, pseudo_id
