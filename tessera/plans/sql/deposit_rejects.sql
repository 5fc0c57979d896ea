WITH staged AS (
    SELECT log_name, line_no, line, regexp_replace(line, '\s+$', '') AS text FROM deposit_lines
),
matched AS (
    SELECT log_name, line_no, line,
           regexp_matches(text, '^(?s)(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}):(.+?):([A-Z_]+):(\d+):(.*)$') AS ok,
           try_strptime(regexp_extract(text, '^(?s)(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}):(.+?):([A-Z_]+):(\d+):(.*)$', 1),
                        '%Y-%m-%d %H:%M:%S') AS ts,
           TRY_CAST(regexp_extract(text, '^(?s)(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}):(.+?):([A-Z_]+):(\d+):(.*)$', 4)
                    AS BIGINT) AS size
    FROM staged
)
SELECT log_name, line_no, line,
       CASE WHEN ok THEN 'invalid date or size' ELSE 'not an event line' END AS reason
FROM matched
WHERE NOT (ok AND ts IS NOT NULL AND size IS NOT NULL)
