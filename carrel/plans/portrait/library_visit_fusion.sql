WITH stay AS (
    SELECT record_id, user_id, ts AS entered_at, lead(ts) OVER u AS left_at
    FROM passage WINDOW u AS (PARTITION BY user_id ORDER BY ts, record_id)
    QUALIFY direction = 'in' AND lead(direction) OVER u = 'out' AND left_at > ts
), piece AS (
    SELECT stay.record_id, sit.record_id AS sit_id, epoch_us(greatest(sit_at, entered_at)) AS since,
        epoch_us(least(leave_at, left_at)) AS till
    FROM stay JOIN sit ON stay.user_id = sit.user_id AND sit_at < left_at AND leave_at > entered_at
), seated AS (
    SELECT record_id, count(*) AS pieces, sum(greatest(till - greatest(since, reached), 0)) / 60e6 AS minutes
    FROM (
        SELECT *, max(till) OVER (
            PARTITION BY record_id ORDER BY since, sit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached FROM piece
    ) GROUP BY record_id
), fused AS (
    SELECT v.*, coalesce(pieces, 0) AS sits, coalesce(minutes, 0) AS seated_minutes,
        (SELECT count(*) FROM loans WHERE user_id = v.user_id AND entered_at <= borrowed_at AND borrowed_at < left_at)
            AS borrowed,
        (SELECT count(*) FROM loans WHERE user_id = v.user_id AND entered_at <= returned_at AND returned_at < left_at)
            AS returned
    FROM stay v LEFT JOIN seated USING (record_id)
)
SELECT *, ['other', 'study', 'lending', 'both'][1 + sign(sits) + 2 * sign(borrowed + returned)] AS activity FROM fused
