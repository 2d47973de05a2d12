WITH seen AS (
    SELECT user_id, max(day) AS last_day, (DATE '2025-06-02' - last_day)::INT AS days_absent,
        max(gap)::INT AS longest_gap_days
    FROM (
        SELECT user_id, ts::DATE AS day, day - lag(day) OVER (PARTITION BY user_id ORDER BY ts) AS step,
            nullif(step, 0) AS gap
        FROM passage WHERE ts < '2025-06-02'
    )
    GROUP BY user_id
)
SELECT user_id, CASE WHEN last_day IS NULL THEN 'never' WHEN days_absent > 30 THEN 'absent'
    WHEN longest_gap_days > 90 THEN 'past_gap' END AS reason, last_day, days_absent, longest_gap_days
FROM patrons LEFT JOIN seen USING (user_id) WHERE reason IS NOT NULL
