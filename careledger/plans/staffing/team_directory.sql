WITH members AS (
    SELECT *,
        count(equipe_nome) OVER (PARTITION BY cod_cnes, competencia, equipe_ine, equipe_nome)
            AS n_name,
        count(equipe_tipo) OVER (PARTITION BY cod_cnes, competencia, equipe_ine, equipe_tipo)
            AS n_type,
        count(DISTINCT cns) OVER (PARTITION BY cod_cnes, competencia, equipe_ine, cod_cbo)
            AS n_alike
    FROM roster
    WHERE equipe_ine IS NOT NULL
)
SELECT cod_cnes, competencia, equipe_ine,
    first(equipe_nome ORDER BY n_name DESC, equipe_nome) AS equipe_nome,
    first(equipe_tipo ORDER BY n_type DESC, equipe_tipo) AS equipe_tipo,
    count(DISTINCT cns) AS n_people,
    coalesce(sum(ch_ambulatorial_sus), 0)::BIGINT AS outpatient_hours,
    list_sort(list(DISTINCT {cod_cbo: cod_cbo, n_people: n_alike})) AS occupations
FROM members
GROUP BY ALL
