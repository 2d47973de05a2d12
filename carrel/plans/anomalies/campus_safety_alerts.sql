WITH judged AS (
    SELECT user_id, ts::DATE AS day, lead(ts) OVER u IS NULL AND DATE '2025-06-02' - day > 30 AS long_absence,
        direction = 'in' AND hour(ts) < 5 AS night_entry,
        direction = 'out' AND lag(direction) OVER u = 'in' AND ts > lag(ts) OVER u + INTERVAL 16 HOUR AS overlong_stay,
        direction = lag(direction) OVER u AND ts > lag(ts) OVER u + INTERVAL 60 SECOND AS broken_sequence
    FROM passage WHERE ts < '2025-06-02' WINDOW u AS (PARTITION BY user_id ORDER BY ts, record_id)
)
SELECT sha256(outer_key || unhex(sha256(inner_key || encode(user_id::VARCHAR)))) AS pseudo_id, reason,
    count(*) AS events, min(day) AS first_day, max(day) AS last_day,
    if(reason = 'long_absence' OR events >= 5, 'high', 'low') AS severity
FROM judged UNPIVOT (applies FOR reason IN (long_absence, night_entry, overlong_stay, broken_sequence)), demo_key
WHERE applies GROUP BY pseudo_id, reason
