WITH busiest AS (
    SELECT url FROM dir_docs WHERE url IS NOT NULL GROUP BY url ORDER BY count(*) DESC, url LIMIT 1
), rec AS (
    SELECT rtrim(path, '/') AS p, title FROM record_map WHERE url = (SELECT url FROM busiest)
    ORDER BY length(rtrim(path, '/')) DESC, rtrim(path, '/') DESC LIMIT 1
), records AS (
    SELECT rtrim(path, '/') AS rpath,
           first({'title': title, 'url': url, 'record_type': record_type}
                 ORDER BY title DESC NULLS LAST, url DESC NULLS LAST, record_type DESC NULLS LAST) AS r
    FROM record_map GROUP BY 1
), targets AS (
    SELECT DISTINCT array_to_string(parts[1:i], '/') AS path
    FROM (SELECT string_split((SELECT p FROM rec), '/') AS parts), range(1, len(parts)) AS r(i)
    WHERE array_to_string(parts[1:i], '/') NOT IN ('', '/')
), nearest AS (
    SELECT w.path, first(r.r ORDER BY length(r.rpath) DESC) AS r
    FROM targets w JOIN records r ON r.rpath NOT IN ('', '/') AND (w.path = r.rpath OR starts_with(w.path, r.rpath || '/'))
    GROUP BY w.path
), tags AS (
    SELECT sha1(path) AS id, path, r.title AS title, r.url AS url, lower(r.record_type) AS record_type
    FROM nearest WHERE r.title IS NOT NULL AND r.title <> ''
)
SELECT coalesce(d.id, t.id) AS id, coalesce(d.path, t.path) AS path, d.archive_path,
       CASE WHEN t.id IS NULL THEN d.title ELSE t.title END AS title,
       CASE WHEN t.id IS NULL THEN d.url ELSE t.url END AS url,
       CASE WHEN t.id IS NULL THEN d.record_type ELSE t.record_type END AS record_type
FROM dir_docs d FULL JOIN tags t ON d.id = t.id
