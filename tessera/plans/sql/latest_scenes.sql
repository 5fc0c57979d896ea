SELECT (row_number() OVER (ORDER BY temporal.start_time DESC NULLS LAST, id))::INTEGER AS rank,
       id, temporal.start_time AS start_time, file.path AS path
FROM scene_docs WHERE spatial.geometries.display.type IS NOT NULL
ORDER BY temporal.start_time DESC NULLS LAST, id LIMIT 200
