WITH listed AS (
    SELECT spot, line_no, regexp_replace(line, '[ \t\r\n]+$', '') AS path FROM path_lists
    WHERE regexp_replace(line, '[ \t\r\n]+$', '') <> ''
), paths AS (SELECT DISTINCT path FROM listed WHERE contains(path, '/')),
keyed AS (SELECT path, lower(regexp_extract(path, '^(.*)/', 1)) AS dir_key, regexp_extract(path, '[^/]*$', 0) AS name_key FROM paths),
counts AS (SELECT lower(info.directory) AS dir_key, info.name AS name_key, count(*) AS n FROM file_docs GROUP BY 1, 2)
SELECT k.path, k.dir_key, k.name_key, coalesce(c.n, 0)::BIGINT AS n_hits,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n = 1 THEN 'present' ELSE 'ambiguous' END AS status
FROM keyed k LEFT JOIN counts c ON k.dir_key = c.dir_key AND k.name_key = c.name_key
