WITH listed AS (
    SELECT spot, line_no, regexp_replace(line, '[ \t\r\n]+$', '') AS path FROM path_lists
    WHERE regexp_replace(line, '[ \t\r\n]+$', '') <> ''
), paths AS (SELECT DISTINCT path FROM listed),
counts AS (SELECT file.path AS path, count(*) AS n FROM scene_docs GROUP BY 1)
SELECT p.path, coalesce(c.n, 0)::BIGINT AS n_hits,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n = 1 THEN 'present' ELSE 'ambiguous' END AS status
FROM paths p LEFT JOIN counts c ON p.path = c.path
