SELECT id, info.directory || '/' || info.name AS path FROM file_docs
WHERE info.md5 = '' AND info.location IS DISTINCT FROM 'on_tape'
