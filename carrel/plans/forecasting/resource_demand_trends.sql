WITH numbered AS (
    SELECT *, (day - date_trunc('week', min(day) OVER (PARTITION BY kind))::DATE) // 7 AS week FROM resource_use
),
series AS (
    SELECT kind, resource, week, coalesce(sum(amount), 0) AS demand
    FROM (SELECT DISTINCT kind, resource FROM numbered)
    JOIN (SELECT kind, unnest(range(max(week) + 1)) AS week FROM numbered GROUP BY kind) USING (kind)
    LEFT JOIN numbered USING (kind, resource, week)
    GROUP BY ALL
)
SELECT kind, resource, count(*)::INT AS weeks, covar_pop(demand, week) / nullif(var_pop(week), 0) AS slope,
    avg(demand) - slope * avg(week) AS intercept,
    if(weeks > 1, greatest(intercept + slope * weeks, 0), NULL) AS next_week,
    CASE sign(round(slope, 9)) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat' END AS direction
FROM series GROUP BY kind, resource
