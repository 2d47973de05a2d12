WITH candidate AS (
    SELECT a.scholar_id, b.partner_id, a.degree, count(*) AS shared_coauthors, sum(1 / ln(b.degree)) AS adamic_adar
    FROM link a JOIN link b ON a.partner_id = b.scholar_id AND a.scholar_id <> b.partner_id GROUP BY ALL
)
SELECT scholar_id,
    row_number() OVER (PARTITION BY scholar_id ORDER BY round(adamic_adar, 9) DESC, partner_id)::INT AS rank,
    partner_id, shared_coauthors, shared_coauthors / (degree + partner_degree - shared_coauthors) AS jaccard,
        adamic_adar
FROM candidate ANTI JOIN link USING (scholar_id, partner_id)
JOIN (SELECT partner_id, count(*) AS partner_degree FROM link GROUP BY ALL) USING (partner_id)
QUALIFY rank <= 10
