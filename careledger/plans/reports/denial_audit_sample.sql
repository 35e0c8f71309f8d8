SELECT id, cod_cnes, competencia, cod_proced, cod_cbo, situacao, count(*) OVER stratum AS n_stratum,
    n_stratum / ceil(n_stratum / 20) AS weight
FROM claims
WHERE situacao <> ''
WINDOW stratum AS (PARTITION BY cod_cnes, year(competencia))
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || id)) <= ceil(n_stratum / 20)
