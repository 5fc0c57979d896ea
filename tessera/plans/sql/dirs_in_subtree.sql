WITH busiest AS (
    SELECT url FROM dir_docs WHERE url IS NOT NULL GROUP BY url ORDER BY count(*) DESC, url LIMIT 1
), rec AS (
    SELECT rtrim(path, '/') AS p, title FROM record_map WHERE url = (SELECT url FROM busiest)
    ORDER BY length(rtrim(path, '/')) DESC, rtrim(path, '/') DESC LIMIT 1
)
SELECT id, path, archive_path FROM dir_docs
WHERE archive_path = (SELECT p FROM rec) OR starts_with(archive_path, (SELECT p FROM rec) || '/')
