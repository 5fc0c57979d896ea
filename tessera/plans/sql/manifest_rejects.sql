WITH newest AS (
    SELECT spot, max(log_name) AS log_name FROM manifest_lines GROUP BY spot
),
body AS (
    SELECT m.spot, m.log_name, m.line_no, m.line, string_split(trim(m.line), '|') AS fields
    FROM manifest_lines m JOIN newest n ON m.spot = n.spot AND m.log_name = n.log_name
    WHERE NOT starts_with(m.line, '#')
)
SELECT spot, log_name, line_no, line,
       CASE WHEN contains(line, '|') THEN 'expected five fields' ELSE 'no field separator' END AS reason
FROM body
WHERE NOT (contains(line, '|') AND len(fields) = 5)
