WITH loc AS (
    SELECT path, CASE WHEN bool_or(stage IN ('D', 'R')) THEN 'on_disk' ELSE 'on_tape' END AS location
    FROM tape_files WHERE path IS NOT NULL AND stage IN ('T', 'D', 'R') GROUP BY path
),
keyed AS (SELECT sha1(path) AS id, location FROM loc)
SELECT coalesce(s.id, k.id) AS id, s.data_format, s.index_entry_creation,
       CASE WHEN k.location IS NULL THEN s.file
            ELSE {'filename': s.file.filename, 'path': s.file.path, 'directory': s.file.directory,
                  'size': s.file.size, 'data_file': s.file.data_file, 'quicklook_file': s.file.quicklook_file,
                  'location': k.location}
       END AS file,
       s.misc, s.parameters, s.spatial, s.temporal
FROM scene_docs s FULL OUTER JOIN keyed k ON s.id = k.id
