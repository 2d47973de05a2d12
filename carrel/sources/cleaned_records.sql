-- The cleaned records on which every job's SQL definition builds.
WITH
patron AS (
    SELECT user_id, birth_year, enrol_year, nullif(lower(trim(gender, ' ')), '') AS gender,
        nullif(lower(trim(college, ' ')), '') AS college, nullif(lower(trim(identity, ' ')), '') AS identity
    FROM patrons
),
passage AS (
    SELECT record_id, user_id, ts, nullif(lower(trim(gate, ' ')), '') AS gate, lower(trim(direction, ' ')) AS direction
    FROM (SELECT DISTINCT * FROM entry_records)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(direction, ' ')) IN ('in', 'out')
),
entry AS (SELECT * FROM passage WHERE direction = 'in'),
sit AS (
    SELECT record_id, user_id, seat_id, sit_at, leave_at, nullif(lower(trim(room, ' ')), '') AS room,
        epoch_us(leave_at) - epoch_us(sit_at) AS micros
    FROM (SELECT DISTINCT * FROM seat_records)
    WHERE user_id IS NOT NULL AND leave_at > sit_at
),
sit_hour AS (
    SELECT record_id, user_id, room, hour_start, greatest(sit_at, hour_start) AS since,
        least(leave_at, hour_start + INTERVAL 1 HOUR) AS till, epoch_us(till) - epoch_us(since) AS micros
    FROM (SELECT *, unnest(range(date_trunc('hour', sit_at), leave_at, INTERVAL 1 HOUR)) AS hour_start FROM sit)
),
away AS (
    SELECT user_id, epoch_us(next_sit) - epoch_us(leave_at) AS micros
    FROM (SELECT *, lead(sit_at) OVER (PARTITION BY user_id ORDER BY sit_at, record_id) AS next_sit FROM sit)
    WHERE next_sit > leave_at AND next_sit::DATE = leave_at::DATE
),
book AS (
    SELECT book_id, title, greatest(coalesce(copies, 1), 1) AS copies,
        nullif(lower(trim(doc_type, ' ')), '') AS doc_type, nullif(lower(trim(language, ' ')), '') AS language,
        nullif(lower(trim(subject, ' ')), '') AS subject
    FROM books
),
loan AS (SELECT * REPLACE (greatest(coalesce(renewals, 0), 0) AS renewals) FROM loans),
book_loan AS (SELECT *, coalesce(doc_type, 'unknown') AS category FROM loan JOIN book USING (book_id)),
rating AS (
    SELECT user_id, book_id, sum(1 + renewals / 2) AS strength FROM loan WHERE user_id IS NOT NULL GROUP BY ALL
),
patron_total AS (
    SELECT *,
        (SELECT count(*) FROM entry WHERE user_id = patron.user_id) AS entry_count,
        (SELECT count(*) FROM loan WHERE user_id = patron.user_id) AS loan_count,
        (SELECT coalesce(sum(micros), 0) / 3600e6 FROM sit WHERE user_id = patron.user_id) AS seat_hours
    FROM patron
),
patron_group AS (
    SELECT *, CASE greatest(gates, lending, seats, 1)
        WHEN 1 THEN 'light_user' WHEN gates THEN 'frequent_visitor' WHEN lending THEN 'borrower'
        ELSE 'seat_regular' END AS group_name
    FROM (
        SELECT *, coalesce(round(entry_count / nullif(avg(entry_count) OVER (), 0), 9), 0) AS gates,
            coalesce(round(loan_count / nullif(avg(loan_count) OVER (), 0), 9), 0) AS lending,
            coalesce(round(seat_hours / nullif(avg(seat_hours) OVER (), 0), 9), 0) AS seats
        FROM patron_total
    )
),
patron_reading AS (
    SELECT user_id, birth_year, coalesce(gender, 'unknown') AS gender, coalesce(college, 'unknown') AS college,
        coalesce(identity, 'unknown') AS identity, coalesce(category, 'none') AS top_doc_type,
        (SELECT count(*) FROM loan WHERE user_id = patron.user_id) AS volume
    FROM patron LEFT JOIN (
        SELECT user_id, category FROM book_loan GROUP BY user_id, category
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
    ) USING (user_id)
),
resource_use AS (
    SELECT 'gate' AS kind, coalesce(gate, 'unknown') AS resource, user_id, ts::DATE AS day, 1e0 AS amount FROM entry
    UNION ALL SELECT 'room', coalesce(room, 'unknown'), user_id, sit_at::DATE, micros / 60e6 FROM sit
    UNION ALL SELECT 'doc_type', category, user_id, borrowed_at::DATE, 1 FROM book_loan
),
article AS (
    SELECT * REPLACE (coalesce(nullif(lower(trim(column_name, ' ')), ''), 'unknown') AS column_name) FROM articles
),
article_text AS (
    SELECT article_id, part, flatten([
        CASE WHEN regexp_matches(run, '\p{Han}') THEN [run[i:i + 1] FOR i IN range(1, length(run))] ELSE [run] END
        FOR run IN regexp_extract_all(lower(coalesce(body, '')), '\p{Han}{2,}|[^\P{L}\p{Han}]{2,}')
    ]) AS terms
    FROM (SELECT article_id, unnest(['title', 'content']) AS part, unnest([title, content]) AS body FROM articles)
),
keyword AS (
    SELECT article_id, term, tf, df, tf * ln(((SELECT count(*) FROM articles) + 1) / (df + 1)) AS score
    FROM (
        SELECT article_id, term, sum(if(part = 'title', 3, 1))::BIGINT AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT article_id, part, unnest(terms) AS term FROM article_text)
        GROUP BY article_id, term
    )
),
visit AS (
    SELECT record_id, user_id, ts, article_id, logged_at, if(lower(trim(action, ' ')) = 'click', 2, 1) AS weight
    FROM (SELECT DISTINCT * FROM access_log)
    WHERE ts IS NOT NULL AND article_id IS NOT NULL AND lower(trim(action, ' ')) IN ('view', 'click')
),
scholar AS (
    SELECT scholar_id, nullif(lower(trim(dept, ' ')), '') AS dept, nullif(lower(trim(inst, ' ')), '') AS inst
    FROM scholars
),
author AS (SELECT DISTINCT paper_id, scholar_id FROM authorships WHERE scholar_id IS NOT NULL),
author_field AS (
    SELECT DISTINCT paper_id, scholar_id, lower(trim(field, ' ')) AS field
    FROM authorships WHERE scholar_id IS NOT NULL AND trim(field, ' ') <> ''
),
link AS (
    SELECT a.scholar_id, b.scholar_id AS partner_id, count(*) AS papers,
        count(*) OVER (PARTITION BY a.scholar_id) AS degree
    FROM author a JOIN author b ON a.paper_id = b.paper_id AND a.scholar_id <> b.scholar_id
    GROUP BY a.scholar_id, b.scholar_id
),
-- The demonstration key under the two pads of HMAC-SHA-256.
demo_key AS (
    SELECT unhex(array_to_string([printf('%02x', xor(b, 54)) FOR b IN bytes], '')) AS inner_key,
        unhex(array_to_string([printf('%02x', xor(b, 92)) FOR b IN bytes], '')) AS outer_key
    FROM (SELECT [ascii('demo-key'[i]) FOR i IN range(1, 65)] AS bytes)
)
