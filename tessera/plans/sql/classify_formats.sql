WITH listed AS (
    SELECT spot, line_no, regexp_replace(line, '[ \t\r\n]+$', '') AS path FROM path_lists
    WHERE regexp_replace(line, '[ \t\r\n]+$', '') <> ''
), paths AS (SELECT DISTINCT path FROM listed)
SELECT path, CASE
    WHEN ends_with(path, '.nc') THEN 'NetCDF'
    WHEN ends_with(path, '.na') THEN 'NASA Ames'
    WHEN ends_with(path, '.pp') THEN 'PP'
    WHEN ends_with(path, '.grb') OR ends_with(path, '.grib') OR ends_with(path, '.GRB') OR ends_with(path, '.GRIB')
        THEN 'GRIB'
    WHEN ends_with(path, '.manifest') THEN 'Manifest'
    WHEN contains(path, 'metadata_tags.json') THEN 'Metadata tags json'
    WHEN ends_with(path, '.kmz') OR ends_with(path, '.kml') THEN 'KMZ'
    WHEN ends_with(path, '.hdf') THEN 'hdf2'
END AS format FROM paths
