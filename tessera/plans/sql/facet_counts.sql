SELECT misc.platform.Satellite AS satellite, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, misc.platform.Satellite))::INTEGER AS rank
FROM scene_docs WHERE misc.platform.Satellite IS NOT NULL AND spatial.geometries.display.type IS NOT NULL
GROUP BY 1 ORDER BY n DESC, satellite LIMIT 10
