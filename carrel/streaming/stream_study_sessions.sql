WITH marked AS (
    SELECT *, sit_at > INTERVAL 30 MINUTE + max(leave_at) OVER (
        PARTITION BY user_id ORDER BY sit_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_break
    FROM sit
)
SELECT user_id, min(sit_at) AS session_start, max(leave_at) AS session_end, count(*) AS sits,
    sum(micros) / 60e6 AS seat_minutes
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY sit_at, record_id) AS breaks FROM marked
)
GROUP BY user_id, breaks
