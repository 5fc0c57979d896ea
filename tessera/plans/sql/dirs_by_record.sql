WITH busiest AS (
    SELECT url FROM dir_docs WHERE url IS NOT NULL GROUP BY url ORDER BY count(*) DESC, url LIMIT 1
)
SELECT id, archive_path FROM dir_docs WHERE url = (SELECT url FROM busiest)
