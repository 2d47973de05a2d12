WITH calendar AS (
    SELECT kind, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM resource_use GROUP BY kind
),
series AS (
    SELECT kind, resource, day, coalesce(sum(amount), 0) AS demand
    FROM (SELECT DISTINCT kind, resource FROM resource_use) JOIN calendar USING (kind)
    LEFT JOIN resource_use USING (kind, resource, day)
    GROUP BY ALL
)
SELECT *, avg(demand) OVER (PARTITION BY kind, resource ORDER BY day ROWS 6 PRECEDING) AS mean_7_days,
    isodow(day)::INT AS weekday, weekofyear(day)::INT AS iso_week,
    strftime(day - INTERVAL 1 MONTH, '%Y') || if(month(day) BETWEEN 2 AND 7, '-spring', '-autumn') AS semester
FROM series
