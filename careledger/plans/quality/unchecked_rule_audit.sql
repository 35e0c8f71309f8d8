WITH typed AS (
    SELECT id AS source_id, trim(cod_proced, ' ') AS cod_proced, trim(cod_cbo, ' ') AS cod_cbo,
        natureza, especialidade, nivel_atencao
    FROM unchecked_rows WHERE table_name = 'care_rules'
), drafts AS (
    SELECT typed.*, descricao FROM typed LEFT JOIN procedure_codes USING (cod_proced)
)
SELECT cod_proced, cod_cbo, source_id, d.nivel_atencao, derived_level,
    d.nivel_atencao IS DISTINCT FROM derived_level AS is_stale,
    r.nivel_atencao AS stored_level,
    count(c.id) AS n_claims, coalesce(sum(qtd_aprovada), 0)::BIGINT AS qtd_aprovada
FROM ${derived_levels} d
LEFT JOIN care_rules r USING (cod_proced, cod_cbo)
LEFT JOIN claims c USING (cod_proced, cod_cbo)
GROUP BY ALL
