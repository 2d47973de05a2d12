SELECT user_id, gender, college, identity, entry_count,
    (SELECT count(DISTINCT ts::DATE) FROM entry WHERE user_id = p.user_id) AS active_days,
    ['morning', 'afternoon', 'evening'][(
        SELECT CASE WHEN hour(ts) BETWEEN 5 AND 11 THEN 1 WHEN hour(ts) BETWEEN 12 AND 17 THEN 2 ELSE 3 END
        FROM entry WHERE user_id = p.user_id GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )] AS usual_band,
    (SELECT gate FROM entry WHERE user_id = p.user_id GROUP BY 1 ORDER BY count(gate) DESC, 1 LIMIT 1) AS top_gate,
    loan_count,
    (SELECT doc_type FROM book_loan WHERE user_id = p.user_id GROUP BY 1 ORDER BY count(doc_type) DESC, 1 LIMIT 1)
        AS top_doc_type,
    (SELECT language FROM book_loan WHERE user_id = p.user_id GROUP BY 1 ORDER BY count(language) DESC, 1 LIMIT 1)
        AS top_language,
    (SELECT count(*) FROM sit WHERE user_id = p.user_id) AS sit_count,
    (SELECT avg(micros) / 60e6 FROM sit WHERE user_id = p.user_id) AS mean_sit_minutes,
    (SELECT room FROM sit WHERE user_id = p.user_id GROUP BY 1 ORDER BY count(room) DESC, 1 LIMIT 1) AS top_room
FROM patron_total p
