WITH request AS (
    SELECT line_id, field[1] AS stamp, field[3] AS who, split_part(field[5], '?', 1) AS path,
        [p FOR p IN string_split(field[5][length(path) + 2:], '&') IF split_part(p, '=', 1) = 'id'][1] AS parameter,
        CASE WHEN path = '/read' THEN parameter[4:] WHEN starts_with(path, '/article/') THEN path[10:] END AS named
    FROM (SELECT DISTINCT line_id, string_split(line, ' ') AS field FROM server_lines)
    WHERE field[4] = 'GET' AND field[6] IN ('200', '304')
)
SELECT line_id, try_strptime(stamp, '%Y-%m-%dT%H:%M:%S') AS ts,
    if(regexp_full_match(who, '[0-9]{1,18}'), try_cast(who AS BIGINT), NULL) AS user_id,
    try_cast(named AS BIGINT) AS article_id, nullif(lower(trim(column_name, ' ')), '') AS column_name, title
FROM request LEFT JOIN articles ON try_cast(named AS BIGINT) = articles.article_id
WHERE regexp_full_match(named, '[0-9]{1,18}') AND strftime(ts, '%Y-%m-%dT%H:%M:%S') = stamp AND year(ts) > 0
