WITH spot_text AS (
    SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM spot_lines
), spot_fields AS (
    SELECT line_no, string_split_regex(text, '\s+') AS f FROM spot_text WHERE text <> ''
), spot_rows AS (
    SELECT f[1] AS spot, f[2] AS root, line_no FROM spot_fields
    WHERE len(f) = 2 AND f[1] <> 'spot-2502-backup-test'
), spot_map AS (
    SELECT spot, arg_max(root, line_no) AS root, max(line_no)::INTEGER AS line_no FROM spot_rows GROUP BY spot
), targets AS (SELECT DISTINCT target AS storage_path FROM link_map), split AS (
    SELECT storage_path,
           CASE WHEN contains(storage_path, '/archive/')
                THEN regexp_extract(storage_path, '^.*?/archive/([^/]*)', 1) END AS spot,
           CASE WHEN contains(storage_path, '/archive/')
                 AND regexp_extract(storage_path, '^.*?/archive/[^/]*/(.*)$', 1) <> ''
                THEN regexp_extract(storage_path, '^.*?/archive/[^/]*/(.*)$', 1) END AS suffix
    FROM targets
)
SELECT p.storage_path, p.spot, p.suffix,
       CASE WHEN s.root IS NULL THEN NULL WHEN p.suffix IS NULL THEN s.root ELSE s.root || '/' || p.suffix END
       AS archive_path
FROM split p LEFT JOIN spot_map s ON p.spot = s.spot
