SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY round(score, 9) DESC, term)::INT AS rank,
    term, tf, df, score
FROM keyword QUALIFY rank <= 10
