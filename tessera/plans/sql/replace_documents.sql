WITH idx AS (
    SELECT id, first(doc ORDER BY seq DESC) AS doc FROM doc_changes WHERE op = 'index' GROUP BY id
), merged AS (
    SELECT f.id, CASE WHEN i.id IS NULL THEN f.info ELSE i.doc END AS info FROM file_docs f LEFT JOIN idx i ON f.id = i.id
    UNION ALL
    SELECT id, doc FROM idx WHERE id NOT IN (SELECT id FROM file_docs)
)
SELECT id AS id,
       info.name AS name,
       info.name_auto AS name_auto,
       info.directory AS directory,
       info.size AS size,
       info.md5 AS md5,
       info.location AS location,
       info.type AS type,
       info.format AS format,
       info.spot_name AS spot_name,
       info.phenomena AS phenomena,
       info.temporal.start_time AS start_time,
       info.temporal.end_time AS end_time
FROM merged
