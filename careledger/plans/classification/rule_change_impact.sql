WITH revised AS ${clean_rules},
proposed AS (
    FROM revised UNION ALL BY NAME FROM care_rules ANTI JOIN revised USING (cod_proced, cod_cbo)
), under_proposal AS (
    WITH care_rules AS (FROM proposed)
    SELECT id, nivel_atencao_efetivo AS new_level FROM ${claim_levels}
)
SELECT competencia, nivel_atencao_efetivo AS old_level, new_level, count(*) AS n_claims,
    count(DISTINCT cod_cnes) AS n_facilities, sum(qtd_aprovada)::BIGINT AS qtd_aprovada
FROM ${claim_levels} JOIN under_proposal USING (id)
GROUP BY ALL
