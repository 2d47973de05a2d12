WITH sighting AS (
    SELECT DISTINCT user_id, ts::DATE AS day, hour(ts) || ' ' || coalesce(gate, 'unknown') AS seen FROM passage
), clue AS (
    SELECT user_id, if(a.seen = b.seen, 1, 2) AS clue_size, count(*) OVER (PARTITION BY day, a.seen, b.seen) AS crowd
    FROM sighting a JOIN sighting b USING (user_id, day) WHERE a.seen <= b.seen
)
SELECT sha256(outer_key || unhex(sha256(inner_key || encode(user_id::VARCHAR)))) AS pseudo_id, clue_size,
    count(*) AS clues, count(*) FILTER (crowd = 1) AS unique_clues, count(*) FILTER (crowd < 5) AS exposed_clues,
    min(crowd) AS smallest_crowd, avg(1 / crowd) AS risk
FROM clue, demo_key GROUP BY pseudo_id, clue_size
