WITH dep_text AS (
    SELECT log_name, line_no, regexp_replace(line, '\s+$', '') AS text FROM deposit_lines
), dep_match AS (
    SELECT log_name, line_no,
           regexp_extract(text, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}):(.+?):([A-Z_]+):(\d+):(.*)$',
                          ['ts', 'path', 'action', 'size', 'message']) AS m,
           regexp_matches(text, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}):(.+?):([A-Z_]+):(\d+):(.*)$') AS ok
    FROM dep_text
), events AS (
    SELECT log_name, line_no, try_strptime(m.ts, '%Y-%m-%d %H:%M:%S') AS ts, m.path AS path, m.action AS action,
           try_cast(m.size AS BIGINT) AS size, m.message AS message
    FROM dep_match
    WHERE ok AND try_strptime(m.ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND try_cast(m.size AS BIGINT) IS NOT NULL
), readmes AS (
    SELECT path, first(message ORDER BY log_name DESC, line_no DESC) AS content FROM events
    WHERE action = 'DEPOSIT' AND regexp_extract(path, '[^/]*$', 0) = '00README' GROUP BY path
), per_dir AS (
    SELECT sha1(regexp_extract(path, '^(.*)/', 1)) AS id, content FROM readmes
)
SELECT coalesce(d.id, r.id) AS id, d.path, coalesce(r.content, d.readme) AS readme
FROM dir_docs d FULL JOIN per_dir r ON d.id = r.id
