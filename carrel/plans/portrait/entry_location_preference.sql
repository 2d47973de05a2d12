SELECT user_id, gate, entries, entries / sum(entries) OVER (PARTITION BY user_id) AS share,
    row_number() OVER (PARTITION BY user_id ORDER BY entries DESC, gate)::INT AS rank,
    share / (sum(entries) OVER (PARTITION BY gate) / sum(entries) OVER ()) AS lift
FROM (SELECT user_id, gate, count(*) AS entries FROM entry WHERE gate IS NOT NULL GROUP BY ALL)
