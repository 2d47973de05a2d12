SELECT *, cume_dist() OVER (ORDER BY loan_count) >= 0.8 AND cume_dist() OVER (ORDER BY renewals) >= 0.8
    AND renewals > 0 AS likely_satisfied
FROM (
    SELECT user_id, count(*) AS loan_count, sum(loan.renewals)::BIGINT AS renewals,
        avg(loan.renewals) AS renewals_per_loan, count(*) FILTER (loan.renewals > 0) / count(*) AS renewed_share
    FROM loan WHERE user_id IS NOT NULL GROUP BY user_id
)
