SELECT grain, bucket, count(*) AS loan_count, count(DISTINCT user_id) AS borrowers,
    count(*) / (SELECT count(*) FROM loans) AS share
FROM (
    SELECT user_id, unnest(['hour', 'weekday', 'month', 'semester']) AS grain, unnest([
        strftime(borrowed_at, '%H'), isodow(borrowed_at)::VARCHAR, strftime(borrowed_at, '%Y-%m'),
        strftime(borrowed_at - INTERVAL 1 MONTH, '%Y') || if(month(borrowed_at) BETWEEN 2 AND 7, '-spring', '-autumn')
    ]) AS bucket
    FROM loans
)
GROUP BY grain, bucket
