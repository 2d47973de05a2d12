WITH counted AS (
    SELECT user_id, category AS doc_type, strftime(borrowed_at, '%Y-%m') AS month,
        0.5 ^ ((DATE '2025-06-02' - borrowed_at::DATE) / 180) AS weight
    FROM book_loan WHERE borrowed_at < '2025-06-02'
),
demand AS (
    SELECT doc_type, count(*) FILTER (month BETWEEN '2024-08' AND '2025-01') * least(2, greatest(0.5, coalesce(
        count(*) FILTER (month BETWEEN '2025-02' AND '2025-05')
            / nullif(count(*) FILTER (month BETWEEN '2024-02' AND '2024-05'), 0), 1))) AS category_demand
    FROM counted GROUP BY doc_type
)
SELECT user_id, doc_type, category_demand,
    category_demand * sum(weight) / sum(sum(weight)) OVER (PARTITION BY doc_type) AS expected_loans
FROM counted JOIN demand USING (doc_type) WHERE user_id IS NOT NULL
GROUP BY user_id, doc_type, category_demand
