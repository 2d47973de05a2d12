WITH category AS (
    SELECT top_doc_type AS value, count(*) / sum(count(*)) OVER () AS overall FROM patron_reading GROUP BY top_doc_type
),
step AS (SELECT DISTINCT volume AS value, cume_dist() OVER (ORDER BY volume) AS overall FROM patron_reading),
difference AS (
    SELECT gender, college, identity, count(*) AS class_size,
        abs(avg((top_doc_type = value)::INT) - overall) AS in_category
    FROM patron_reading CROSS JOIN category GROUP BY gender, college, identity, value, overall
    UNION ALL BY NAME
    SELECT gender, college, identity, count(*) AS class_size, abs(avg((volume <= value)::INT) - overall) AS in_volume
    FROM patron_reading CROSS JOIN step GROUP BY gender, college, identity, value, overall
)
SELECT gender, college, identity, class_size, sum(in_category) / 2 AS category_distance,
    coalesce(sum(in_volume) / nullif(count(in_volume) - 1, 0), 0) AS volume_distance,
    round(category_distance, 9) <= 0.2 AND round(volume_distance, 9) <= 0.2 AS t_ok
FROM difference GROUP BY gender, college, identity, class_size
