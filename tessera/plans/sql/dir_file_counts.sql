WITH wanted AS (SELECT DISTINCT path AS directory FROM dir_docs WHERE path IS NOT NULL),
counts AS (SELECT info.directory AS directory, count(*) AS n FROM file_docs GROUP BY 1)
SELECT w.directory, coalesce(c.n, 0)::BIGINT AS n_files FROM wanted w LEFT JOIN counts c ON w.directory = c.directory
