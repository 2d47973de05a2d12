WITH period AS (
    SELECT isodow(day) AS weekday, count(*) AS days
    FROM (SELECT unnest(generate_series(min(sit_at)::DATE, max(leave_at)::DATE, INTERVAL 1 DAY)) AS day FROM sit)
    GROUP BY ALL
),
taken AS (
    SELECT room, isodow(hour_start) AS weekday, hour(hour_start) AS hour, sum(micros) AS micros
    FROM sit_hour GROUP BY ALL
),
grid AS (
    SELECT room, weekday::INT AS weekday, hour::INT AS hour, coalesce(micros / 3600e6 / days, 0) AS mean_occupancy,
        coalesce(mean_occupancy / nullif(max(mean_occupancy) OVER (PARTITION BY room), 0), 0) AS relative_load,
        hour >= opens_hour AND hour < closes_hour AS is_open
    FROM rooms CROSS JOIN range(1, 8) AS weekdays(weekday) CROSS JOIN range(24) AS hours(hour)
    LEFT JOIN period USING (weekday) LEFT JOIN taken USING (room, weekday, hour)
)
SELECT *, CASE WHEN is_open AND relative_load < 0.1 THEN 'close'
    WHEN NOT is_open AND EXISTS (
        FROM grid WHERE room = own.room AND weekday = own.weekday AND abs(hour - own.hour) = 1
            AND is_open AND relative_load >= 0.5
    ) THEN 'extend' ELSE 'keep' END AS advice
FROM grid own
