WITH listed AS (
    SELECT regexp_replace(line, '[ \t\r\n]+$', '') AS path FROM path_lists
    WHERE regexp_replace(line, '[ \t\r\n]+$', '') <> ''
), paths AS (SELECT DISTINCT path FROM listed WHERE contains(path, '/')),
split AS (SELECT path, regexp_extract(path, '^(.*)/', 1) AS directory, regexp_extract(path, '[^/]*$', 0) AS name FROM paths),
counts AS (
    SELECT file.directory AS directory, file.data_file AS name, count(*) AS n FROM scene_docs
    WHERE file.directory IS NOT NULL AND file.data_file IS NOT NULL GROUP BY 1, 2
)
SELECT s.path, s.directory, s.name, coalesce(c.n, 0)::BIGINT AS n_hits,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n = 1 THEN 'present' ELSE 'ambiguous' END AS status
FROM split s LEFT JOIN counts c ON s.directory = c.directory AND s.name = c.name
