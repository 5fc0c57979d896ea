WITH incoming AS (
    SELECT path, max(size) AS size FROM tape_files WHERE path IS NOT NULL GROUP BY path
), docs AS (
    SELECT id, info, info.directory || '/' || info.name AS path FROM file_docs
), by_path AS (
    SELECT d.id, i.size FROM docs d JOIN incoming i ON d.path = i.path
), fresh AS (
    SELECT sha1(i.path) AS id, regexp_extract(i.path, '[^/]*$', 0) AS name,
           regexp_extract(i.path, '^(.*)/', 1) AS directory, i.size
    FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM docs d WHERE d.path = i.path)
), joined AS (
    SELECT coalesce(d.id, f.id) AS rid, d.info, p.id IS NOT NULL AS hit, p.size AS key_size,
           f.id IS NOT NULL AS is_new, f.name AS new_name, f.directory AS new_directory, f.size AS new_size
    FROM docs d
    LEFT JOIN by_path p ON p.id = d.id
    FULL JOIN fresh f ON f.id = d.id
)
SELECT rid AS id,
       CASE WHEN is_new THEN coalesce(new_name, info.name) ELSE info.name END AS name,
       info.name_auto AS name_auto,
       CASE WHEN is_new THEN coalesce(new_directory, info.directory) ELSE info.directory END AS directory,
       CASE WHEN hit THEN coalesce(key_size, info.size)
            WHEN is_new THEN coalesce(new_size, info.size)
            ELSE info.size END AS size,
       info.md5 AS md5,
       info.location AS location,
       info.type AS type,
       info.format AS format,
       info.spot_name AS spot_name,
       info.phenomena AS phenomena,
       info.temporal.start_time AS start_time,
       info.temporal.end_time AS end_time
FROM joined
