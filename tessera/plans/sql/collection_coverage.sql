WITH listed AS (
    SELECT spot, line_no, regexp_replace(line, '[ \t\r\n]+$', '') AS path FROM path_lists
    WHERE regexp_replace(line, '[ \t\r\n]+$', '') <> ''
), rules AS (
    SELECT DISTINCT namespace, group_name, root, metadata_pattern
    FROM (SELECT namespace, group_name, unnest(roots) AS root, metadata_pattern FROM rule_config)
    WHERE root IS NOT NULL
), paths AS (SELECT DISTINCT path FROM listed),
scene_counts AS (SELECT file.path AS path, count(*) AS n FROM scene_docs GROUP BY 1),
matching AS (
    SELECT DISTINCT r.namespace, r.group_name, p.path FROM paths p JOIN rules r
      ON r.root NOT IN ('', '/') AND (p.path = r.root OR starts_with(p.path, r.root || '/'))
    WHERE regexp_matches(regexp_extract(p.path, '[^/]*$', 0), '^(?:' || r.metadata_pattern || ')')
), marked AS (
    SELECT m.namespace, m.group_name, coalesce(s.n, 0) AS n FROM matching m LEFT JOIN scene_counts s ON m.path = s.path
), per AS (
    SELECT namespace, group_name, count(*) AS n_files, count(*) FILTER (WHERE n = 1) AS n_in,
           count(*) FILTER (WHERE n = 0) AS n_out, count(*) FILTER (WHERE n > 1) AS n_ambiguous
    FROM marked GROUP BY ALL
), groups AS (SELECT DISTINCT namespace, group_name FROM rules)
SELECT g.namespace, g.group_name, coalesce(n_files, 0)::BIGINT AS n_files, coalesce(n_in, 0)::BIGINT AS n_in,
       coalesce(n_out, 0)::BIGINT AS n_out, coalesce(n_ambiguous, 0)::BIGINT AS n_ambiguous,
       CASE WHEN coalesce(n_files, 0) = 0 THEN 100.0 ELSE ((20000 * (coalesce(n_in, 0)) + (coalesce(n_files, 0))) // (2 * (coalesce(n_files, 0)))) / 100.0 END AS pct_in
FROM groups g LEFT JOIN per p ON g.namespace = p.namespace AND g.group_name = p.group_name
