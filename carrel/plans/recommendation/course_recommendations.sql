WITH reading_list AS (
    SELECT *, count(*) OVER (PARTITION BY course_code) AS list_size
    FROM (SELECT DISTINCT book_id, upper(trim(unnest(course_codes), ' ')) AS course_code FROM books)
    WHERE course_code <> ''
),
scored AS (
    SELECT user_id, course_code, count(*) AS matched_books, list_size, sum(strength) / sqrt(list_size) AS score
    FROM rating JOIN reading_list USING (book_id) GROUP BY user_id, course_code, list_size
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, course_code)::INT AS rank,
    course_code, matched_books, list_size, score
FROM scored QUALIFY rank <= 3
