WITH records AS (
    SELECT rtrim(path, '/') AS rpath,
           first({'title': title, 'url': url, 'record_type': record_type}
                 ORDER BY title DESC NULLS LAST, url DESC NULLS LAST, record_type DESC NULLS LAST) AS r
    FROM record_map GROUP BY 1
), dirs AS (SELECT DISTINCT path FROM dir_docs), nearest AS (
    SELECT d.path, first(r.r ORDER BY length(r.rpath) DESC) AS r
    FROM dirs d JOIN records r ON r.rpath NOT IN ('', '/') AND (d.path = r.rpath OR starts_with(d.path, r.rpath || '/'))
    GROUP BY d.path
)
SELECT path, r.title AS title, r.url AS url, lower(r.record_type) AS record_type
FROM nearest WHERE r.title IS NOT NULL AND r.title <> ''
