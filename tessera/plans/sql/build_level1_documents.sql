WITH spot_text AS (
    SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM spot_lines
), spot_fields AS (
    SELECT line_no, string_split_regex(text, '\s+') AS f FROM spot_text WHERE text <> ''
), spot_rows AS (
    SELECT f[1] AS spot, f[2] AS root, line_no FROM spot_fields
    WHERE len(f) = 2 AND f[1] <> 'spot-2502-backup-test'
), spot_map AS (
    SELECT spot, arg_max(root, line_no) AS root, max(line_no)::INTEGER AS line_no FROM spot_rows GROUP BY spot
), per AS (
    SELECT path, max(size) FILTER (WHERE stage = 'T') AS size, bool_or(stage = 'T') AS t, bool_or(stage IN ('D', 'R')) AS d
    FROM tape_files WHERE path IS NOT NULL GROUP BY path
), cand AS (
    SELECT path, size FROM per WHERE t AND NOT d AND sha1(path) NOT IN (SELECT id FROM file_docs)
), owned AS (
    SELECT c.path, c.size, arg_max(s.spot, length(s.root)) AS spot FROM cand c LEFT JOIN spot_map s
      ON s.root <> '/' AND (c.path = s.root OR starts_with(c.path, s.root || '/'))
    GROUP BY c.path, c.size
)
SELECT sha1(path) AS id, regexp_extract(path, '[^/]*$', 0) AS name, regexp_extract(path, '[^/]*$', 0) AS name_auto,
       regexp_extract(path, '^(.*)/', 1) AS directory, size, '' AS md5, 'on_tape' AS location, 'file' AS type,
       CASE
    WHEN ends_with(path, '.nc') THEN 'NetCDF'
    WHEN ends_with(path, '.na') THEN 'NASA Ames'
    WHEN ends_with(path, '.pp') THEN 'PP'
    WHEN ends_with(path, '.grb') OR ends_with(path, '.grib') OR ends_with(path, '.GRB') OR ends_with(path, '.GRIB') THEN 'GRIB'
    WHEN ends_with(path, '.manifest') THEN 'Manifest'
    WHEN contains(path, 'metadata_tags.json') THEN 'Metadata tags json'
    WHEN ends_with(path, '.kmz') OR ends_with(path, '.kml') THEN 'KMZ'
    WHEN ends_with(path, '.hdf') THEN 'hdf2'
END AS format, spot AS spot_name, NULL AS phenomena,
       NULL::TIMESTAMP AS start_time, NULL::TIMESTAMP AS end_time
FROM owned
