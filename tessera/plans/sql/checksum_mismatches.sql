WITH spot_text AS (
    SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM spot_lines
), spot_fields AS (
    SELECT line_no, string_split_regex(text, '\s+') AS f FROM spot_text WHERE text <> ''
), spot_rows AS (
    SELECT f[1] AS spot, f[2] AS root, line_no FROM spot_fields
    WHERE len(f) = 2 AND f[1] <> 'spot-2502-backup-test'
), spot_map AS (
    SELECT spot, arg_max(root, line_no) AS root, max(line_no)::INTEGER AS line_no FROM spot_rows GROUP BY spot
), newest_log AS (
    SELECT spot, max(log_name) AS log_name FROM manifest_lines GROUP BY spot
), man_fields AS (
    SELECT l.spot, l.log_name, l.line_no, string_split(trim(l.line), '|') AS f
    FROM manifest_lines l JOIN newest_log n ON l.spot = n.spot AND l.log_name = n.log_name
    WHERE NOT starts_with(l.line, '#') AND contains(l.line, '|')
), man_rows AS (
    SELECT m.spot, m.log_name, m.line_no, s.root || '/' || m.f[1] AS path, m.f[2] AS algorithm, m.f[3] AS md5,
           CASE WHEN regexp_matches(m.f[4], '^[+-]?[0-9]+$') THEN try_cast(m.f[4] AS BIGINT) END AS size,
           try_cast(m.f[5] AS TIMESTAMPTZ) AS mtime
    FROM man_fields m JOIN spot_map s ON m.spot = s.spot
    WHERE len(m.f) = 5
), manifest AS (
    SELECT spot, path, arg_max(log_name, line_no) AS log_name, arg_max(algorithm, line_no) AS algorithm,
           arg_max(md5, line_no) AS md5, arg_max(size, line_no) AS size, arg_max(mtime, line_no) AS mtime
    FROM man_rows GROUP BY spot, path
), manifest_by_path AS (
    SELECT m.path, arg_max(m.md5, length(s.root)) AS md5
    FROM manifest m JOIN spot_map s ON m.spot = s.spot GROUP BY m.path
)
SELECT d.id, d.info.directory || '/' || d.info.name AS path, d.info.md5 AS old_md5, m.md5 AS new_md5
FROM file_docs d JOIN manifest_by_path m ON d.info.directory || '/' || d.info.name = m.path
WHERE d.info.md5 IS DISTINCT FROM m.md5
