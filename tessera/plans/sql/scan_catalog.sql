SELECT id, info.name AS name, info.directory AS directory, info.size AS size, info.md5 AS md5
FROM file_docs WHERE info.location = 'on_disk'
