WITH RECURSIVE logs AS (
    SELECT user_id, ln(1 + entry_count) AS x, ln(1 + loan_count) AS y, ln(1 + seat_hours) AS z FROM patron_total
),
point AS (
    SELECT user_id, [
        coalesce((x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0), 0),
        coalesce((y - avg(y) OVER ()) / nullif(stddev_pop(y) OVER (), 0), 0),
        coalesce((z - avg(z) OVER ()) / nullif(stddev_pop(z) OVER (), 0), 0)
    ] AS position
    FROM logs
),
near AS (
    SELECT a.user_id, b.user_id AS other FROM point a JOIN point b ON list_distance(a.position, b.position) <= 0.3
),
core AS (SELECT user_id FROM near GROUP BY user_id HAVING count(*) >= 5),
reached(user_id, cluster_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM core
    UNION ALL
    SELECT near.other, min(reached.cluster_id)
    FROM reached JOIN core USING (user_id) JOIN near USING (user_id)
    LEFT JOIN recurring.reached known ON known.user_id = near.other
    WHERE known.cluster_id IS NULL OR reached.cluster_id < known.cluster_id
    GROUP BY near.other
)
SELECT user_id,
    CASE WHEN user_id IN (FROM core) THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM point LEFT JOIN reached USING (user_id)
