WITH kept AS (
    SELECT * FROM claims
    QUALIFY id = min(id) OVER (PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, situacao)
)
SELECT delivery_id, line_no, s.id AS claim_id,
    list_where(['qtd_apresentada', 'qtd_aprovada', 'val_apresentado', 'val_aprovado'], [
        d.qtd_apresentada IS DISTINCT FROM s.qtd_apresentada,
        d.qtd_aprovada IS DISTINCT FROM s.qtd_aprovada,
        d.val_apresentado IS DISTINCT FROM s.val_apresentado,
        d.val_aprovado IS DISTINCT FROM s.val_aprovado
    ]) AS changed,
    d.qtd_aprovada::BIGINT - s.qtd_aprovada AS qtd_aprovada_change,
    d.val_aprovado - s.val_aprovado AS val_aprovado_change
FROM ${delivered_rows} d
JOIN kept s USING (cod_cnes, competencia, cod_proced, cod_cbo, situacao)
WHERE target = 'claims' AND violations IS NULL AND len(changed) > 0
