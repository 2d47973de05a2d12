SELECT group_name, feature, count(*) AS patron_count, avg(value) AS mean_value, median(value) AS median_value,
    sum(value) / nullif(any_value(whole_sum), 0) AS share, avg(value) / nullif(any_value(whole_mean), 0) AS lift
FROM (
    SELECT *, sum(value) OVER (PARTITION BY feature) AS whole_sum, avg(value) OVER (PARTITION BY feature) AS whole_mean
    FROM patron_group UNPIVOT (value FOR feature IN (entry_count, loan_count, seat_hours))
)
GROUP BY group_name, feature
