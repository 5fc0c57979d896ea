WITH loc AS (
    SELECT path, CASE WHEN bool_or(stage IN ('D', 'R')) THEN 'on_disk' ELSE 'on_tape' END AS location
    FROM tape_files WHERE path IS NOT NULL AND stage IN ('T', 'D', 'R') GROUP BY path
),
carried AS (
    SELECT file.path AS path, count(*) AS n FROM scene_docs WHERE file.path IS NOT NULL GROUP BY file.path
)
SELECT l.path, CASE WHEN c.n IS NULL THEN 'unknown' ELSE 'updated' END AS status,
       coalesce(c.n, 0) AS n_scenes, l.location AS new_location
FROM loc l LEFT JOIN carried c ON c.path = l.path
