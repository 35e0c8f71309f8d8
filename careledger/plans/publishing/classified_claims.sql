SELECT levels.id, cod_cnes, competencia, cod_proced, cod_cbo, qtd_apresentada, qtd_aprovada,
    situacao, is_glosada, coalesce(nome_curto, nome_fantasia) AS nome_estabelecimento,
    tipo_estabelecimento, procedure_codes.descricao AS desc_procedimento,
    occupation_codes.descricao AS desc_cbo, natureza, especialidade, nivel_atencao_efetivo
FROM ${claim_levels} levels
LEFT JOIN short_names USING (cod_cnes)
LEFT JOIN procedure_codes USING (cod_proced)
LEFT JOIN occupation_codes USING (cod_cbo)
