WITH sequenced AS (
    SELECT *, lag(ts) OVER u AS previous_ts, lag(direction) OVER u AS previous,
        count(*) OVER (PARTITION BY user_id, direction) AS alike,
        count(*) OVER (PARTITION BY user_id, direction, hour(ts)) AS alike_in_hour
    FROM passage WINDOW u AS (PARTITION BY user_id ORDER BY ts, record_id)
),
judged AS (
    SELECT *, direction = 'in' AND previous = 'in' AND ts > previous_ts + INTERVAL 60 SECOND AS repeated_entry,
        direction = 'out' AND (previous IS NULL OR previous = 'out' AND ts > previous_ts + INTERVAL 60 SECOND)
            AS exit_without_entry,
        direction = 'out' AND previous = 'in' AND ts > previous_ts + INTERVAL 16 HOUR AS overlong_stay,
        direction = 'in' AND alike >= 30 AND alike_in_hour * 50 < alike AS unusual_hour
    FROM sequenced
)
SELECT record_id, reason, user_id, ts, previous_ts
FROM judged UNPIVOT (applies FOR reason IN (repeated_entry, exit_without_entry, overlong_stay, unusual_hour))
WHERE applies
