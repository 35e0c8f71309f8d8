SELECT id, cod_cnes, competencia, cod_cbo, qtd_aprovada, nivel_atencao_efetivo,
    if(n_people IS NULL, 'ESPECIALIZADA', 'APS') AS nivel_mensal
FROM ${claim_levels} LEFT JOIN ${monthly_primary_care_list} USING (competencia, cod_cbo)
WHERE rule_level = 'CONTEXTUAL' AND nivel_mensal <> nivel_atencao_efetivo
