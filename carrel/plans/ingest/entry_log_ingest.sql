SELECT record_id, user_id, ts, ts::DATE AS day, gate, direction,
    coalesce(user_id IN (SELECT user_id FROM patrons), false) AS registered, deliveries,
    CASE WHEN user_id IS NULL THEN 'no_user' WHEN ts IS NULL THEN 'no_time'
        WHEN direction IS NULL OR direction NOT IN ('in', 'out') THEN 'bad_direction' ELSE 'clean' END AS status
FROM (
    SELECT record_id, user_id, ts, nullif(lower(trim(gate, ' ')), '') AS gate,
        nullif(lower(trim(direction, ' ')), '') AS direction, count(*) AS deliveries
    FROM entry_records GROUP BY ALL
)
