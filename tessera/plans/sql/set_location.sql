WITH loc AS (
    SELECT path, CASE WHEN bool_or(stage IN ('D', 'R')) THEN 'on_disk' ELSE 'on_tape' END AS location
    FROM tape_files WHERE path IS NOT NULL AND stage IN ('T', 'D', 'R') GROUP BY path
), keyed AS (SELECT sha1(path) AS kid, location AS new_location FROM loc), joined AS (
    SELECT coalesce(f.id, k.kid) AS rid, f.info, k.new_location FROM file_docs f FULL JOIN keyed k ON f.id = k.kid
)
SELECT rid AS id,
       info.name AS name,
       info.name_auto AS name_auto,
       info.directory AS directory,
       info.size AS size,
       info.md5 AS md5,
       coalesce(new_location, info.location) AS location,
       info.type AS type,
       info.format AS format,
       info.spot_name AS spot_name,
       info.phenomena AS phenomena,
       info.temporal.start_time AS start_time,
       info.temporal.end_time AS end_time
FROM joined
