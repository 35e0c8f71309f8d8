SELECT competencia, cod_cbo, count(DISTINCT cns) AS n_people, count(DISTINCT equipe_ine) AS n_teams,
    cod_cbo IN (SELECT cod_cbo FROM primary_care_list) AS on_fixed_list
FROM roster
WHERE equipe_tipo IN ('FAMILIA', 'BUCAL', 'MULTI')
GROUP BY competencia, cod_cbo
