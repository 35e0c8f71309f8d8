SELECT cod_cnes, competencia, cod_proced, cod_cbo,
    coalesce(situacao, '') AS situacao, kept_id, list(id ORDER BY id) AS extra_ids,
    sum(qtd_aprovada)::BIGINT AS extra_qtd_aprovada,
    sum(val_aprovado)::DECIMAL(22, 2) AS extra_val_aprovado
FROM (
    SELECT *, min(id) OVER (
        PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, '')
    ) AS kept_id
    FROM claims
)
WHERE id <> kept_id
GROUP BY ALL
