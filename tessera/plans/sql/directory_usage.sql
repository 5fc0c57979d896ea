WITH files AS (SELECT info.directory AS d, coalesce(info.size, 0) AS size FROM file_docs WHERE info.directory IS NOT NULL),
cuts AS (SELECT d, size, unnest(range(1, length(d) + 2)) AS pos FROM files),
below AS (SELECT d, size, d[1:pos - 1] AS directory FROM cuts WHERE pos = length(d) + 1 OR d[pos] = '/')
SELECT directory, count(*) FILTER (WHERE directory = d)::BIGINT AS n_direct, count(*)::BIGINT AS n_files, sum(size)::BIGINT AS bytes
FROM below WHERE directory NOT IN ('', '/') GROUP BY directory
