SELECT grouping(g, c, i)::INT AS rolled_up, coalesce(g, '*') AS gender, coalesce(c, '*') AS college,
    coalesce(i, '*') AS identity, count(*) AS patron_count,
    count(*) FILTER (entry_count + loan_count + seat_hours > 0) AS active_patrons,
    avg(entry_count) AS mean_entries, avg(loan_count) AS mean_loans, avg(seat_hours) AS mean_seat_hours
FROM (
    SELECT *, coalesce(gender, 'unknown') AS g, coalesce(college, 'unknown') AS c, coalesce(identity, 'unknown') AS i
    FROM patron_total
)
GROUP BY CUBE (g, c, i) HAVING count(*) > 0
