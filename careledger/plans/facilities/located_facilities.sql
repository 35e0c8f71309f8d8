-- The newest record of each facility whose location is usable.
SELECT cod_cnes, status, nivel_atencao,
    try_cast(split_part(location, ',', 1) AS DECIMAL(35, 32)) AS lat,
    try_cast(split_part(location, ',', 2) AS DECIMAL(35, 32)) AS lon
FROM ${facility_directory}
WHERE regexp_full_match(location, ' *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *')
    AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
