SELECT CASE grouping(column_name, article_id, day) WHEN 0 THEN 'article_day' WHEN 1 THEN 'article'
        WHEN 2 THEN 'column_day' WHEN 3 THEN 'column' ELSE 'site' END AS level,
    column_name, article_id, day, count(*) AS visits, count(*) FILTER (weight = 2) AS click_count,
    count(*) - count(user_id) AS anonymous_visits, count(DISTINCT user_id) AS readers
FROM (
    SELECT visit.*, ts::DATE AS day, coalesce(column_name, 'unknown') AS column_name
    FROM visit LEFT JOIN article USING (article_id)
)
GROUP BY GROUPING SETS ((column_name, article_id, day), (column_name, article_id), (column_name, day), (column_name),
    ())
HAVING count(*) > 0
