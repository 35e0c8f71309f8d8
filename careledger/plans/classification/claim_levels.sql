-- The claims that have a facility record in force, with all that the cascade looks at.
WITH floors AS (
    SELECT *, competencia AS snapshot_month, nivel_atencao AS facility_text, CASE
        WHEN contains(nivel_atencao, '01 ATENCAO BASICA') THEN 'APS'
        WHEN contains(nivel_atencao, 'HOSPITALAR') THEN 'HOSPITALAR'
        WHEN regexp_matches(nivel_atencao, '02|04') THEN 'ESPECIALIZADA'
    END AS floor_level
    FROM facilities
)
SELECT claims.*, coalesce(situacao, '') <> '' AS is_glosada,
    snapshot_month, nome_fantasia, tipo_estabelecimento, facility_text, floor_level,
    natureza, especialidade, care_rules.nivel_atencao AS rule_level,
    listed.cod_cbo IS NOT NULL AS is_listed,
    coalesce(
        nullif(rule_level, 'CONTEXTUAL'),
        CASE WHEN rule_level IS NOT NULL THEN if(is_listed, 'APS', 'ESPECIALIZADA') END,
        floor_level,
        'NÃO CLASSIFICADO'
    ) AS nivel_atencao_efetivo
FROM claims
ASOF JOIN floors USING (cod_cnes, competencia)
LEFT JOIN care_rules USING (cod_proced, cod_cbo)
LEFT JOIN primary_care_list listed USING (cod_cbo)
