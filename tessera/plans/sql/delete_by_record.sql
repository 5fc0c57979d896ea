WITH busiest AS (
    SELECT url FROM dir_docs WHERE url IS NOT NULL GROUP BY url ORDER BY count(*) DESC, url LIMIT 1
)
SELECT id, path, archive_path, title, url, record_type FROM dir_docs
WHERE url IS NULL OR url <> (SELECT url FROM busiest)
