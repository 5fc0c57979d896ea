WITH spot_text AS (
    SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM spot_lines
), spot_fields AS (
    SELECT line_no, string_split_regex(text, '\s+') AS f FROM spot_text WHERE text <> ''
), spot_rows AS (
    SELECT f[1] AS spot, f[2] AS root, line_no FROM spot_fields
    WHERE len(f) = 2 AND f[1] <> 'spot-2502-backup-test'
), spot_map AS (
    SELECT spot, arg_max(root, line_no) AS root, max(line_no)::INTEGER AS line_no FROM spot_rows GROUP BY spot
), listed AS (
    SELECT spot, line_no, regexp_replace(line, '[ \t\r\n]+$', '') AS path FROM path_lists
    WHERE regexp_replace(line, '[ \t\r\n]+$', '') <> ''
), distinct_listed AS (
    SELECT DISTINCT spot, path FROM listed
), per_spot AS (
    SELECT spot, count(*) AS total, count(*) FILTER (WHERE sha1(path) IN (SELECT id FROM file_docs)) AS indexed
    FROM distinct_listed GROUP BY spot
), coverage AS (
    SELECT s.spot, coalesce(p.total, 0)::BIGINT AS total, coalesce(p.indexed, 0)::BIGINT AS indexed,
           (coalesce(p.total, 0) - coalesce(p.indexed, 0))::BIGINT AS missing
    FROM spot_map s LEFT JOIN per_spot p ON s.spot = p.spot
), rows AS (
    SELECT spot, false AS is_total, total, indexed, missing FROM coverage
    UNION ALL
    SELECT NULL, true, coalesce(sum(total), 0)::BIGINT, coalesce(sum(indexed), 0)::BIGINT,
           coalesce(sum(missing), 0)::BIGINT FROM coverage
)
SELECT spot, is_total, total, indexed, missing, CASE WHEN total = 0 THEN 0.0 ELSE ((20000 * (missing) + (total)) // (2 * (total))) / 100.0 END AS pct_missing FROM rows
