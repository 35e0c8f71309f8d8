SELECT *, nivel_atencao_efetivo <> nivel_documentado AS differs
FROM (
    SELECT id, nivel_atencao_efetivo, CASE
        WHEN rule_level IS NULL THEN 'NÃO CLASSIFICADO'
        WHEN rule_level <> 'CONTEXTUAL' THEN rule_level
        WHEN is_listed THEN 'APS'
        WHEN cod_cbo IN (
            SELECT cod_cbo FROM occupation_codes WHERE starts_with(descricao, 'Médico')
        ) THEN 'ESPECIALIZADA'
        WHEN floor_level IS NOT NULL THEN floor_level
        WHEN contains(facility_text, 'NAO SE APLICA') THEN 'REVISAO MANUAL'
        ELSE 'NÃO CLASSIFICADO'
    END AS nivel_documentado
    FROM ${claim_levels}
)
