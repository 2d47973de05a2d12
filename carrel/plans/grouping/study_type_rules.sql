WITH habit AS (
    SELECT user_id, count(DISTINCT ts::DATE) AS active_days,
        count(*) FILTER (hour(ts) BETWEEN 5 AND 8) / count(*) AS early_share,
        count(*) FILTER (hour(ts) NOT BETWEEN 5 AND 19) / count(*) AS night_share
    FROM entry GROUP BY user_id
)
SELECT *, CASE WHEN cume_dist() OVER (ORDER BY active_days) >= 0.8 THEN 'high_frequency'
    WHEN early_share >= 0.4 THEN 'early_bird' WHEN night_share >= 0.4 THEN 'night_owl' ELSE 'regular' END AS study_type
FROM habit
