WITH RECURSIVE node AS (
    SELECT scholar_id, count(papers) AS degree, coalesce(sum(papers), 0)::BIGINT AS strength, count(*) OVER () AS n
    FROM (SELECT scholar_id FROM scholars UNION SELECT scholar_id FROM author) LEFT JOIN link USING (scholar_id)
    GROUP BY scholar_id
),
ranked AS (
    SELECT 0 AS step, scholar_id, degree, strength, n, 1 / n AS pagerank FROM node
    UNION ALL
    SELECT step + 1, scholar_id, degree, strength, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(degree = 0, pagerank, 0)) OVER () / n)
    FROM ranked LEFT JOIN (
        SELECT partner_id, sum(pagerank * papers / strength) AS received
        FROM ranked JOIN link USING (scholar_id) GROUP BY ALL
    ) ON partner_id = scholar_id
    WHERE step < 20
)
SELECT scholar_id, degree, strength, pagerank FROM ranked WHERE step = 20
