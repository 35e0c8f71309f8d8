-- The rows that loading the claims inserts, in a batch or as a stream, apart from their ids.
WITH delivered AS (
    SELECT * FROM ${delivered_rows} WHERE target = 'claims'
), unstored AS (
    SELECT *
    FROM delivered ANTI JOIN claims USING (cod_cnes, competencia, cod_proced, cod_cbo, situacao)
), refused AS (
    SELECT delivery_id FROM delivered WHERE violations IS NOT NULL
    UNION SELECT delivery_id FROM delivered ANTI JOIN facilities USING (cod_cnes, competencia)
    UNION SELECT delivery_id FROM unstored ANTI JOIN procedure_codes USING (cod_proced)
    UNION SELECT delivery_id FROM unstored ANTI JOIN occupation_codes USING (cod_cbo)
)
SELECT cod_cnes, competencia, cod_proced, cod_cbo, qtd_apresentada, qtd_aprovada, val_apresentado,
    val_aprovado, situacao, situacao <> '' AS is_glosada
FROM unstored ANTI JOIN refused USING (delivery_id)
QUALIFY row_number() OVER (
    PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, situacao ORDER BY delivery_id, line_no
) = 1
