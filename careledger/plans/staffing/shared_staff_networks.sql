WITH RECURSIVE links AS (
    SELECT DISTINCT competencia, a.cod_cnes, b.cod_cnes AS other
    FROM roster a JOIN roster b USING (competencia, cns)
), reached(competencia, cod_cnes, origin) AS (
    SELECT competencia, cod_cnes, cod_cnes FROM links
    UNION
    SELECT competencia, other, origin
    FROM reached JOIN links USING (competencia, cod_cnes)
    WHERE origin < other
), placed AS (
    SELECT competencia, cod_cnes, min(origin) AS network FROM reached GROUP BY ALL
)
SELECT *
FROM placed
JOIN (
    SELECT competencia, network, count(DISTINCT cod_cnes) AS n_facilities,
        count(DISTINCT cns) AS n_people
    FROM placed JOIN roster USING (competencia, cod_cnes)
    GROUP BY ALL
) USING (competencia, network)
