WITH listed AS (
    SELECT spot, line_no, regexp_replace(line, '[ \t\r\n]+$', '') AS path FROM path_lists
    WHERE regexp_replace(line, '[ \t\r\n]+$', '') <> ''
), parts AS (
    SELECT spot, line_no, path, regexp_extract(path, '^(.*/)', 1) AS head,
           regexp_extract(path, '[^/]*$', 0) AS name FROM listed
)
SELECT spot, line_no, path,
       CASE WHEN head = '' THEN '' WHEN rtrim(head, '/') = '' THEN head ELSE rtrim(head, '/') END AS directory,
       name,
       CASE WHEN contains(ltrim(name, '.'), '.') THEN regexp_extract(ltrim(name, '.'), '(\.[^.]*)$', 1)
            ELSE 'File without extension.' END AS extension
FROM parts
