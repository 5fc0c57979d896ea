WITH trimmed AS (
    SELECT CAST(line_no AS INTEGER) AS line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text
    FROM spot_lines
)
SELECT line_no, line, 'expected spot and root' AS reason
FROM trimmed
WHERE text <> '' AND len(regexp_split_to_array(text, '\s+')) <> 2
