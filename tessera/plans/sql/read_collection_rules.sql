SELECT DISTINCT namespace, group_name, unnest(roots) AS root, metadata_pattern FROM rule_config
