SELECT record_id, user_id, room, coalesce(room IN (SELECT room FROM rooms), false) AS known_room, sit_at::DATE AS day,
    if(status = 'clean', (epoch_us(leave_at) - epoch_us(sit_at)) / 60e6, NULL) AS minutes,
    if(minutes > 720, 720, minutes) AS bounded_minutes, status
FROM (
    SELECT DISTINCT * REPLACE (nullif(lower(trim(room, ' ')), '') AS room),
        CASE WHEN user_id IS NULL THEN 'no_user' WHEN sit_at IS NULL THEN 'no_start' WHEN leave_at IS NULL THEN 'no_end'
            WHEN leave_at <= sit_at THEN 'bad_duration' ELSE 'clean' END AS status
    FROM seat_records
)
