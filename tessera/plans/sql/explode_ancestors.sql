WITH paths AS (
    SELECT DISTINCT path, string_split(path, '/') AS parts FROM dir_docs WHERE starts_with(path, '/')
), prefixes AS (
    SELECT path, i - 1 AS level, array_to_string(parts[1:i], '/') AS ancestor
    FROM paths, range(2, len(parts) + 1) AS r(i)
)
SELECT path, ancestor, level::INTEGER AS level FROM prefixes WHERE ancestor NOT IN ('', '/')
