SELECT user_id, grain, bucket, count(*) AS entries,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id, grain) AS share,
    count(DISTINCT ts::DATE) AS active_days, entries / active_days AS entries_per_active_day
FROM (
    SELECT *, unnest(['hour', 'weekday', 'week']) AS grain,
        unnest([strftime(ts, '%H'), isodow(ts)::VARCHAR, strftime(date_trunc('week', ts), '%Y-%m-%d')]) AS bucket
    FROM entry
)
GROUP BY user_id, grain, bucket
