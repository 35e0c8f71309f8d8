SELECT cod_cnes, competencia,
    row_number() OVER (facility_month ORDER BY qtd_aprovada DESC, cod_proced)::INTEGER AS position,
    cod_proced, descricao AS desc_procedimento, qtd_aprovada,
    qtd_aprovada / nullif(sum(qtd_aprovada) OVER facility_month, 0) AS share
FROM (
    SELECT cod_cnes, competencia, cod_proced, sum(qtd_aprovada)::BIGINT AS qtd_aprovada
    FROM claims
    GROUP BY ALL
)
LEFT JOIN procedure_codes USING (cod_proced)
WINDOW facility_month AS (PARTITION BY cod_cnes, competencia)
QUALIFY position <= 10
