WITH class AS (
    SELECT g::INT AS gender_level, c::INT AS college_level, i::INT AS identity_level, b::INT AS birth_level,
        count(*) AS size
    FROM patron_reading, range(2) AS g(g), range(2) AS c(c), range(2) AS i(i), range(3) AS b(b)
    GROUP BY g, c, i, b, if(g = 0, gender, '*'), if(c = 0, college, '*'), if(i = 0, identity, '*'),
        CASE b WHEN 0 THEN birth_year WHEN 1 THEN floor(birth_year / 10) END
)
SELECT gender_level, college_level, identity_level, birth_level,
    gender_level + college_level + identity_level + birth_level AS height, count(*) FILTER (size >= 5) AS classes,
    sum(if(size < 5, size, 0))::BIGINT AS suppressed, avg(size) FILTER (size >= 5) AS mean_class_size,
    sum(size * if(size >= 5, size, (SELECT count(*) FROM patrons)))::BIGINT AS discernibility
FROM class GROUP BY gender_level, college_level, identity_level, birth_level
