WITH loc AS (
    SELECT path, CASE WHEN bool_or(stage IN ('D', 'R')) THEN 'on_disk' ELSE 'on_tape' END AS location
    FROM tape_files WHERE path IS NOT NULL AND stage IN ('T', 'D', 'R') GROUP BY path
)
SELECT l.path, sha1(l.path) AS id,
       CASE WHEN f.id IS NULL THEN 'unknown' WHEN f.info.location IS DISTINCT FROM l.location THEN 'changed' ELSE 'same' END
       AS status,
       f.info.location AS old_location, l.location AS new_location
FROM loc l LEFT JOIN file_docs f ON f.id = sha1(l.path)
