SELECT path, CASE WHEN bool_or(stage IN ('D', 'R')) THEN 'on_disk' ELSE 'on_tape' END AS location
FROM tape_files WHERE path IS NOT NULL AND stage IN ('T', 'D', 'R') GROUP BY path
