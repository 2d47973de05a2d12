SELECT user_id, ts AS last_seen, ts + INTERVAL 720 HOUR AS alert_at,
    lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS returned_at, if(returned_at IS NULL, 'open', 'closed') AS status
FROM (SELECT DISTINCT user_id, ts FROM passage)
QUALIFY coalesce(returned_at, max(ts) OVER ()) > alert_at
