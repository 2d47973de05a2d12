SELECT *, recent_strength / sum(recent_strength) OVER (PARTITION BY user_id, facet) AS weight
FROM (
    SELECT user_id, facet, label, sum(1 + renewals / 2) AS strength,
        sum((1 + renewals / 2) * 0.5 ^ ((DATE '2025-06-02' - borrowed_at::DATE) / 180)) AS recent_strength
    FROM book_loan UNPIVOT (label FOR facet IN (doc_type, language, subject))
    WHERE user_id IS NOT NULL AND borrowed_at < '2025-06-02' GROUP BY ALL
)
