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
FROM file_docs WHERE id NOT IN (SELECT id FROM doc_changes WHERE op = 'delete')
