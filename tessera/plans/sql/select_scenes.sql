SELECT id, data_format.format AS format, file.filename AS filename, file.path AS path,
       file.data_file AS data_file, file.quicklook_file AS quicklook_file, file.location AS location,
       file.directory AS directory, misc.platform.Satellite AS satellite, misc.platform.Mission AS mission,
       temporal.start_time AS start_time, spatial.geometries.display AS display
FROM scene_docs WHERE spatial.geometries.display.type IS NOT NULL
