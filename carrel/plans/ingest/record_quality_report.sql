WITH record AS (
    SELECT 'entry_records' AS table_name, COLUMNS(*)::VARCHAR FROM entry_records
    UNION ALL BY NAME SELECT 'seat_records' AS table_name, COLUMNS(*)::VARCHAR FROM seat_records
    UNION ALL BY NAME SELECT 'loans' AS table_name, COLUMNS(*)::VARCHAR FROM loans
    UNION ALL BY NAME SELECT 'access_log' AS table_name, COLUMNS(*)::VARCHAR FROM access_log
),
cell AS (SELECT * FROM record UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))),
known AS (
    SELECT 'user_id' AS column_name, user_id::VARCHAR AS value FROM patrons
    UNION ALL SELECT 'book_id', book_id::VARCHAR FROM books
    UNION ALL SELECT 'article_id', article_id::VARCHAR FROM articles
),
described AS (
    SELECT table_name, column_name, data_type,
        (SELECT count(*) FROM record WHERE table_name = c.table_name) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM record) WHERE table_name = c.table_name) AS distinct_rows
    FROM information_schema.columns c WHERE table_name IN ('entry_records', 'seat_records', 'loans', 'access_log')
)
SELECT table_name, column_name, row_count, row_count - distinct_rows AS repeated_rows,
    row_count - count(cell.value) AS null_count,
    if(data_type = 'VARCHAR', count(*) FILTER (trim(cell.value, ' ') = ''), NULL) AS blank_count,
    count(DISTINCT cell.value) AS distinct_count,
    min(try_cast(cell.value AS TIMESTAMP)) FILTER (data_type = 'TIMESTAMP') AS min_time,
    max(try_cast(cell.value AS TIMESTAMP)) FILTER (data_type = 'TIMESTAMP') AS max_time,
    if(column_name IN ('user_id', 'book_id', 'article_id'), count(cell.value) - count(known.value), NULL)
        AS orphan_count
FROM described LEFT JOIN cell USING (table_name, column_name) LEFT JOIN known USING (column_name, value)
GROUP BY table_name, column_name, data_type, row_count, distinct_rows
