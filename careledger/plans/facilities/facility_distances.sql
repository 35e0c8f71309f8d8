-- Haversine distances, in whole metres, of located facilities up to a degree of latitude apart.
WITH points AS (
    SELECT * REPLACE (lat::DOUBLE AS lat, lon::DOUBLE AS lon) FROM ${located_facilities}
)
SELECT a.cod_cnes, b.cod_cnes AS other, b.status AS other_status, b.nivel_atencao AS other_levels,
    round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))))::INTEGER AS metres
FROM points a JOIN points b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1 AND a.cod_cnes <> b.cod_cnes
