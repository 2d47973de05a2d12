WITH period AS (
    SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS days
    FROM (SELECT unnest(generate_series(min(sit_at)::DATE, max(leave_at)::DATE, INTERVAL 1 DAY)) AS day FROM sit)
    GROUP BY ALL
),
used AS (
    SELECT room, date_trunc('month', hour_start)::DATE AS month_start, sum(micros) AS whole,
        sum(if(hour(hour_start) >= opens_hour AND hour(hour_start) < closes_hour, micros, 0)) AS inside
    FROM sit_hour JOIN rooms USING (room) GROUP BY ALL
)
SELECT *, used_hours / nullif(seats * open_hours, 0) AS utilisation
FROM (
    SELECT room, month_start, (SELECT count(DISTINCT seat_id) FROM sit WHERE room = rooms.room) AS seats,
        days * len([h FOR h IN range(24) IF h >= opens_hour AND h < closes_hour]) AS open_hours,
        coalesce(inside, 0) / 3600e6 AS used_hours, coalesce(whole - inside, 0) / 3600e6 AS after_hours
    FROM rooms CROSS JOIN period LEFT JOIN used USING (room, month_start)
)
