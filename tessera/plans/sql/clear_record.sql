WITH busiest AS (
    SELECT url FROM dir_docs WHERE url IS NOT NULL GROUP BY url ORDER BY count(*) DESC, url LIMIT 1
)
SELECT id, path, archive_path,
       CASE WHEN url = (SELECT url FROM busiest) THEN NULL ELSE title END AS title,
       CASE WHEN url = (SELECT url FROM busiest) THEN NULL ELSE url END AS url,
       CASE WHEN url = (SELECT url FROM busiest) THEN NULL ELSE record_type END AS record_type
FROM dir_docs
