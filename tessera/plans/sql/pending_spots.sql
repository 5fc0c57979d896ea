WITH spot_text AS (
    SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM spot_lines
), spot_fields AS (
    SELECT line_no, string_split_regex(text, '\s+') AS f FROM spot_text WHERE text <> ''
), spot_rows AS (
    SELECT f[1] AS spot, f[2] AS root, line_no FROM spot_fields
    WHERE len(f) = 2 AND f[1] <> 'spot-2502-backup-test'
), spot_map AS (
    SELECT spot, arg_max(root, line_no) AS root, max(line_no)::INTEGER AS line_no FROM spot_rows GROUP BY spot
)
SELECT spot, root FROM spot_map
