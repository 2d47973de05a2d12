WITH wide AS (
    SELECT *, (SELECT count(DISTINCT ts::DATE) FROM entry WHERE user_id = p.user_id) AS active_days,
        (SELECT count(DISTINCT book_id) FROM loan WHERE user_id = p.user_id) AS titles,
        (SELECT coalesce(sum(renewals), 0) FROM loan WHERE user_id = p.user_id) AS renewals,
        (SELECT count(*) FROM sit WHERE user_id = p.user_id) AS sit_count
    FROM patron_total p
),
tall AS (
    SELECT user_id,
        unnest(['entry_count', 'active_days', 'loan_count', 'titles', 'renewals', 'sit_count', 'seat_hours'])
            AS feature,
        unnest(['entry', 'entry', 'loan', 'loan', 'loan', 'seat', 'seat']) AS block,
        unnest([entry_count, active_days, loan_count, titles, renewals, sit_count, seat_hours]) AS raw_value
    FROM wide
)
SELECT *, coalesce((raw_value - avg(raw_value) OVER f) / nullif(stddev_pop(raw_value) OVER f, 0), 0) AS z_score,
    coalesce((raw_value - min(raw_value) OVER f) / nullif(max(raw_value) OVER f - min(raw_value) OVER f, 0), 0)
        AS min_max,
    z_score / sqrt(if(block = 'loan', 3, 2)) AS fused
FROM tall WINDOW f AS (PARTITION BY feature)
