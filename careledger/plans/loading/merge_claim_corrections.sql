WITH kept AS (
    SELECT cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, '') AS situacao,
        min(id) AS claim_id,
        arg_min(struct_pack(qtd_apresentada, qtd_aprovada, val_apresentado, val_aprovado), id)
            AS was
    FROM claims
    GROUP BY ALL
), newest AS (
    SELECT cod_cnes, competencia, cod_proced, cod_cbo, situacao, last(
        struct_pack(qtd_apresentada, qtd_aprovada, val_apresentado, val_aprovado)
        ORDER BY delivery_id, line_no
    ) AS sent
    FROM ${delivered_rows}
    WHERE target = 'claims' AND violations IS NULL
    GROUP BY ALL
)
SELECT cod_cnes, competencia, cod_proced, cod_cbo, unnest(coalesce(sent, was)), situacao, claim_id,
    CASE
        WHEN claim_id IS NULL THEN 'inserted'
        WHEN coalesce(sent, was) IS DISTINCT FROM was THEN 'updated'
        ELSE 'kept'
    END AS action
FROM kept FULL JOIN newest USING (cod_cnes, competencia, cod_proced, cod_cbo, situacao)
