SELECT user_id, hour, micros / 60e6 AS minutes, micros / sum(micros) OVER (PARTITION BY user_id) AS share,
    row_number() OVER (PARTITION BY user_id ORDER BY micros DESC, hour) = 1 AS is_peak
FROM (SELECT user_id, hour(hour_start)::INT AS hour, sum(micros) AS micros FROM sit_hour GROUP BY ALL)
