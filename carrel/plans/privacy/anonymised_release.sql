WITH generalised AS (
    SELECT [g + c + i + b, g, c, i] AS scheme, top_doc_type, {
        gender: if(g = 0, gender, '*'), college: if(c = 0, college, '*'), identity: if(i = 0, identity, '*'),
        birth_year: coalesce(
            CASE b WHEN 0 THEN birth_year::VARCHAR WHEN 1 THEN (floor(birth_year / 10)::INT * 10)::VARCHAR ELSE '*' END,
            'unknown')
    } AS class
    FROM patron_reading, range(2) AS g(g), range(2) AS c(c), range(2) AS i(i), range(3) AS b(b)
),
category AS (
    SELECT top_doc_type AS value, count(*) / sum(count(*)) OVER () AS overall FROM patron_reading GROUP BY top_doc_type
),
judged AS (
    SELECT scheme, class, size,
        size >= 5 AND count(*) FILTER (share > 0) >= 2 AND round(sum(abs(share - overall)) / 2, 9) <= 0.2 AS passes
    FROM (
        SELECT scheme, class, value, overall, count(*) AS size, avg((top_doc_type = value)::INT) AS share
        FROM generalised CROSS JOIN category GROUP BY ALL
    )
    GROUP BY scheme, class, size
),
allowed AS (SELECT scheme FROM judged GROUP BY scheme HAVING 20 * sum(if(passes, 0, size)) <= sum(size))
SELECT class.gender, class.college, class.identity, class.birth_year, top_doc_type, count(*) AS patron_count
FROM generalised JOIN judged USING (scheme, class)
WHERE passes AND scheme = (SELECT min(scheme) FROM allowed) GROUP BY ALL
