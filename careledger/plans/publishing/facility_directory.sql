SELECT cod_cnes, coalesce(nome_curto, nome_fantasia) AS nome_exibicao,
    facilities.* EXCLUDE (id, cod_cnes, competencia), competencia AS competencia_referencia
FROM facilities LEFT JOIN short_names USING (cod_cnes)
QUALIFY competencia = max(competencia) OVER (PARTITION BY cod_cnes)
ORDER BY cod_cnes
