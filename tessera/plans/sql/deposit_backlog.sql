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
), deposits AS (
    SELECT DISTINCT log_name, path FROM events WHERE starts_with(log_name, 'deposit_ingest1.') AND action = 'DEPOSIT'
)
SELECT log_name, count(*)::BIGINT AS n_missing FROM deposits
WHERE sha1(path) NOT IN (SELECT id FROM file_docs) GROUP BY log_name ORDER BY log_name DESC
