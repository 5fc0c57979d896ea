WITH spot_text AS (
    SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM spot_lines
), spot_fields AS (
    SELECT line_no, string_split_regex(text, '\s+') AS f FROM spot_text WHERE text <> ''
), spot_rows AS (
    SELECT f[1] AS spot, f[2] AS root, line_no FROM spot_fields
    WHERE len(f) = 2 AND f[1] <> 'spot-2502-backup-test'
), spot_map AS (
    SELECT spot, arg_max(root, line_no) AS root, max(line_no)::INTEGER AS line_no FROM spot_rows GROUP BY spot
), docs AS (
    SELECT id, info, info.directory || '/' || info.name AS path FROM file_docs
), owned AS (
    SELECT d.id, arg_max(s.spot, length(s.root)) AS spot FROM docs d LEFT JOIN spot_map s
      ON d.path IS NOT NULL AND s.root <> '/' AND (d.path = s.root OR starts_with(d.path, s.root || '/'))
    GROUP BY d.id
)
SELECT o.spot, count(*)::BIGINT AS n_files,
       count(*) FILTER (WHERE d.info.md5 = '')::BIGINT AS n_md5_empty,
       count(*) FILTER (WHERE d.info IS NULL OR d.info.md5 IS NULL)::BIGINT AS n_md5_null,
       count(*) FILTER (WHERE d.info IS NULL OR d.info.location IS NULL)::BIGINT AS n_location_null,
       count(*) FILTER (WHERE d.info IS NULL OR d.info.spot_name IS NULL)::BIGINT AS n_spot_name_null,
       count(*) FILTER (WHERE d.info.spot_name IS NOT NULL AND d.info.spot_name IS DISTINCT FROM o.spot)::BIGINT
           AS n_spot_name_wrong
FROM docs d JOIN owned o ON d.id = o.id GROUP BY o.spot
