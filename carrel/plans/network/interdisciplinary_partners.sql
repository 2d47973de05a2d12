WITH vector AS (
    SELECT dept, field, papers / sqrt(sum(papers ^ 2) OVER (PARTITION BY dept)) AS weight
    FROM (
        SELECT dept, field, count(DISTINCT paper_id) AS papers
        FROM author_field JOIN scholar USING (scholar_id) GROUP BY ALL
    )
),
cosine AS (
    SELECT a.dept, b.dept AS partner_dept, sum(a.weight * b.weight) AS value
    FROM vector a JOIN vector b USING (field) GROUP BY ALL
),
candidate AS (
    SELECT a.scholar_id, b.partner_id, own.dept, other.dept AS partner_dept, sum(1 / ln(b.degree)) AS closeness
    FROM link a JOIN link b ON a.partner_id = b.scholar_id
    JOIN scholar own ON own.scholar_id = a.scholar_id JOIN scholar other ON other.scholar_id = b.partner_id
    WHERE own.dept <> other.dept GROUP BY ALL
),
scored AS (
    SELECT candidate.*, coalesce(value, 0) AS overlap, closeness * (1 - overlap) AS score
    FROM candidate ANTI JOIN link USING (scholar_id, partner_id) LEFT JOIN cosine USING (dept, partner_dept)
)
SELECT scholar_id, row_number() OVER (PARTITION BY scholar_id ORDER BY round(score, 9) DESC, partner_id)::INT AS rank,
    * EXCLUDE (scholar_id)
FROM scored QUALIFY rank <= 5
