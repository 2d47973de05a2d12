WITH period AS (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM entry),
series AS (
    SELECT user_id, count(entries) AS active_days, avg(coalesce(entries, 0)) AS m,
        list(coalesce(entries, 0) ORDER BY day) AS x
    FROM (SELECT DISTINCT user_id FROM entry) CROSS JOIN period
    LEFT JOIN (SELECT user_id, ts::DATE AS day, count(*) AS entries FROM entry GROUP BY ALL) USING (user_id, day)
    GROUP BY user_id
),
correlation AS (
    SELECT user_id, active_days, shift,
        coalesce(list_sum([(x[t] - m) * (x[t + shift] - m) FOR t IN range(1, len(x) - shift + 1)]), 0)
            / nullif(list_sum([(v - m) ^ 2 FOR v IN x]), 0) AS strength
    FROM series CROSS JOIN range(1, 15) AS lags(shift)
)
SELECT user_id, active_days, if(strength IS NULL, NULL, shift)::INT AS cycle_days, strength AS cycle_strength,
    max(strength) FILTER (shift = 7) OVER (PARTITION BY user_id) AS weekly_strength
FROM correlation
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(strength, 9) DESC, shift) = 1
