SELECT a.scholar_id AS scholar_a, b.scholar_id AS scholar_b, count(*) AS papers,
    sum(1 / (authors - 1)) AS fractional_weight, min(year) AS first_year, max(year) AS last_year
FROM author a JOIN author b USING (paper_id) JOIN (
    SELECT paper_id, count(DISTINCT scholar_id) AS authors, min(pub_year) AS year FROM authorships GROUP BY paper_id
) USING (paper_id)
WHERE a.scholar_id < b.scholar_id GROUP BY ALL
