WITH file_paths AS (
    SELECT id, info.directory || '/' || info.name AS path FROM file_docs
    WHERE info.directory IS NOT NULL AND info.name IS NOT NULL
), rules AS (
    SELECT DISTINCT namespace, group_name, root, metadata_pattern
    FROM (SELECT namespace, group_name, unnest(roots) AS root, metadata_pattern FROM rule_config)
    WHERE root IS NOT NULL
)
SELECT DISTINCT f.id, f.path FROM file_paths f JOIN rules r
  ON r.namespace = 'eo-scenes' AND r.root NOT IN ('', '/') AND (f.path = r.root OR starts_with(f.path, r.root || '/'))
