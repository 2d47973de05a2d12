WITH daily AS (SELECT gate, ts::DATE AS day, count(*) AS entries FROM entry WHERE gate IS NOT NULL GROUP BY ALL),
tested AS (
    SELECT gate, sum(if(day = target, entries, 0))::DOUBLE AS actual,
        sum(if(target - day = 7, entries, 0))::DOUBLE AS last_week,
        sum(if(target - day IN (7, 14, 21, 28), entries, 0)) / 4 AS weekday_mean,
        sum(if(date_trunc('week', target)::DATE - day BETWEEN 1 AND 28, entries, 0)) / 28 AS recent_mean
    FROM daily CROSS JOIN (SELECT DATE '2025-04-07' + range::INT AS target FROM range(56))
    GROUP BY gate, target
),
scored AS (
    SELECT gate, method, avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ^ 2)) AS rmse,
        avg(abs(actual - forecast) / nullif(actual, 0)) AS mape
    FROM tested UNPIVOT (forecast FOR method IN (last_week, weekday_mean, recent_mean)) GROUP BY ALL
)
SELECT scored.*, scored.mae / nullif(baseline.mae, 0) AS relative_mae
FROM scored JOIN scored baseline ON scored.gate = baseline.gate AND baseline.method = 'last_week'
