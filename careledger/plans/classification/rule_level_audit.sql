WITH drafts AS (
    SELECT care_rules.*, descricao FROM care_rules LEFT JOIN procedure_codes USING (cod_proced)
)
SELECT cod_proced, cod_cbo, nivel_atencao, derived_level,
    nivel_atencao <> derived_level AS is_stale,
    count(*) AS n_claims, sum(qtd_aprovada)::BIGINT AS qtd_aprovada
FROM ${derived_levels} JOIN claims USING (cod_proced, cod_cbo)
GROUP BY ALL
