WITH circle AS (SELECT scholar_id, partner_id FROM link UNION SELECT scholar_id, scholar_id FROM author),
step AS (
    SELECT *, sqrt(count(*) OVER (PARTITION BY scholar_id) * count(*) OVER (PARTITION BY partner_id)) AS divisor
    FROM circle
),
own AS (
    SELECT scholar_id, field, count(*) / sum(count(*)) OVER (PARTITION BY scholar_id) AS value
    FROM author_field GROUP BY scholar_id, field
),
one_hop AS (
    SELECT partner_id AS scholar_id, field, sum(value / divisor) AS value
    FROM own JOIN step USING (scholar_id) GROUP BY ALL
),
two_hops AS (
    SELECT partner_id AS scholar_id, field, sum(value / divisor) AS value
    FROM one_hop JOIN step USING (scholar_id) GROUP BY ALL
)
SELECT scholar_id, field, coalesce(own.value, 0) AS own_share, two_hops.value AS propagated
FROM two_hops LEFT JOIN own USING (scholar_id, field)
