WITH counted AS (
    SELECT scholar_id, (SELECT count(*) FROM link WHERE scholar_id = own.scholar_id) AS degree,
        coalesce(closed, 0) AS triangles
    FROM (SELECT DISTINCT scholar_id FROM author) own LEFT JOIN (
        SELECT a.scholar_id, count(*) AS closed
        FROM link a JOIN link b ON a.scholar_id = b.scholar_id AND a.partner_id < b.partner_id
        JOIN link c ON c.scholar_id = a.partner_id AND c.partner_id = b.partner_id
        GROUP BY ALL
    ) USING (scholar_id)
)
SELECT *, if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering FROM counted
