WITH heated AS (
    SELECT article_id, column_name, published_at, coalesce(max(ts) >= '2025-03-04', false) AS active,
        coalesce(sum(weight * 0.5 ^ (epoch(TIMESTAMP '2025-06-02' - ts) / 86400 / 7)), 0) AS heat
    FROM article LEFT JOIN (FROM visit WHERE ts < '2025-06-02') USING (article_id)
    GROUP BY article_id, column_name, published_at
)
SELECT article_id, column_name, heat,
    row_number() OVER (PARTITION BY column_name ORDER BY round(heat, 9) DESC, article_id)::INT AS article_rank,
    dense_rank() OVER (ORDER BY column_heat DESC, column_name)::INT AS column_rank,
    CASE WHEN active AND article_rank <= 5 THEN 'feature'
        WHEN NOT active AND (published_at IS NULL OR published_at < '2025-03-04') THEN 'retire' ELSE 'keep' END
            AS advice
FROM heated JOIN (SELECT column_name, round(avg(heat), 9) AS column_heat FROM heated GROUP BY ALL) USING (column_name)
