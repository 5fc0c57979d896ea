WITH targets AS (SELECT DISTINCT target AS storage_path FROM link_map), split AS (
    SELECT storage_path,
           CASE WHEN contains(storage_path, '/archive/')
                THEN regexp_extract(storage_path, '^.*?/archive/([^/]*)', 1) END AS spot,
           CASE WHEN contains(storage_path, '/archive/')
                 AND regexp_extract(storage_path, '^.*?/archive/[^/]*/(.*)$', 1) <> ''
                THEN regexp_extract(storage_path, '^.*?/archive/[^/]*/(.*)$', 1) END AS suffix
    FROM targets
)
SELECT storage_path, spot, suffix FROM split
