WITH vector AS (
    SELECT scholar_id, inst, field, count(*) AS papers, sqrt(sum(count(*) ^ 2) OVER (PARTITION BY scholar_id)) AS norm
    FROM author_field JOIN scholar USING (scholar_id) GROUP BY scholar_id, inst, field
),
compared AS (
    SELECT a.scholar_id, b.scholar_id AS partner_id, sum(a.papers * b.papers) / (a.norm * b.norm) AS similarity,
        count(*)::INT AS shared_fields
    FROM vector a JOIN vector b USING (inst, field) WHERE a.scholar_id <> b.scholar_id
    GROUP BY a.scholar_id, b.scholar_id, a.norm, b.norm
)
SELECT scholar_id,
    row_number() OVER (PARTITION BY scholar_id ORDER BY round(similarity, 9) DESC, partner_id)::INT AS rank,
    partner_id, similarity, shared_fields, papers IS NOT NULL AS already_coauthors
FROM compared LEFT JOIN link USING (scholar_id, partner_id) QUALIFY rank <= 5
