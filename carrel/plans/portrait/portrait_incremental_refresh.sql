SELECT user_id, count(ts) AS entry_count, count(DISTINCT ts::DATE) AS active_days, min(ts) AS first_entry,
    max(ts) AS last_entry, count(micros) AS sit_count, coalesce(sum(micros), 0) / 60e6 AS seat_minutes
FROM (SELECT user_id, ts FROM entry UNION ALL BY NAME SELECT user_id, micros FROM sit)
GROUP BY user_id
