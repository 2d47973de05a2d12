WITH RECURSIVE reached(scholar_id, component_id) USING KEY (scholar_id) AS (
    SELECT scholar_id, scholar_id FROM (SELECT scholar_id FROM scholars UNION SELECT scholar_id FROM author)
    UNION ALL
    SELECT partner_id, min(reached.component_id)
    FROM reached JOIN link USING (scholar_id) JOIN recurring.reached known ON known.scholar_id = partner_id
    WHERE reached.component_id < known.component_id GROUP BY partner_id
)
SELECT *, dense_rank() OVER (ORDER BY component_size DESC, component_id) = 1 AS in_largest
FROM (SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM reached)
