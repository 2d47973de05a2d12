WITH short AS (
    SELECT book_id FROM loans LEFT JOIN book USING (book_id) WHERE returned_at IS NULL
    GROUP BY book_id, copies HAVING count(*) >= coalesce(copies, 1)
),
sign AS (
    SELECT user_id, (SELECT sum(1 + renewals) FROM loan WHERE user_id = p.user_id) AS lending,
        (SELECT avg((book_id NOT IN (FROM short))::INT) FROM loan WHERE user_id = p.user_id) AS supply_part,
        (SELECT median(micros) FROM away WHERE user_id = p.user_id) AS pause
    FROM patrons p
)
SELECT user_id,
    if(lending IS NULL, NULL, coalesce(
        (lending - min(lending) OVER ()) / nullif(max(lending) OVER () - min(lending) OVER (), 0), 0.5))
            AS lending_part,
    supply_part,
    if(pause IS NULL, NULL, coalesce(
        (pause - min(pause) OVER ()) / nullif(max(pause) OVER () - min(pause) OVER (), 0), 0.5)) AS seat_part,
    list_avg([lending_part, supply_part, seat_part]) AS score
FROM sign
