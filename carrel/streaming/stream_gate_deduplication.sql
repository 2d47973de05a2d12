SELECT record_id, user_id, ts, gate, direction FROM passage
QUALIFY coalesce(ts > INTERVAL 30 SECOND + lag(ts) OVER (PARTITION BY user_id, gate, direction ORDER BY ts, record_id),
    true)
