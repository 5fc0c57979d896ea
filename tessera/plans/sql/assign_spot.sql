WITH spot_text AS (
    SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM spot_lines
), spot_fields AS (
    SELECT line_no, string_split_regex(text, '\s+') AS f FROM spot_text WHERE text <> ''
), spot_rows AS (
    SELECT f[1] AS spot, f[2] AS root, line_no FROM spot_fields
    WHERE len(f) = 2 AND f[1] <> 'spot-2502-backup-test'
), spot_map AS (
    SELECT spot, arg_max(root, line_no) AS root, max(line_no)::INTEGER AS line_no FROM spot_rows GROUP BY spot
), file_paths AS (
    SELECT id, info.directory || '/' || info.name AS path FROM file_docs
    WHERE info.directory IS NOT NULL AND info.name IS NOT NULL
)
SELECT f.id, f.path, arg_max(s.spot, length(s.root)) AS spot
FROM file_paths f LEFT JOIN spot_map s
  ON s.root <> '/' AND (f.path = s.root OR starts_with(f.path, s.root || '/'))
GROUP BY f.id, f.path
