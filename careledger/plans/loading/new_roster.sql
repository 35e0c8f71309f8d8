-- The rows that loading the roster inserts, apart from their ids.
WITH delivered AS (
    SELECT * FROM ${delivered_rows} WHERE target = 'roster'
), unstored AS (
    SELECT * FROM delivered ANTI JOIN roster USING (cod_cnes, competencia, cns, cod_cbo)
), refused AS (
    SELECT delivery_id FROM delivered WHERE violations IS NOT NULL
    UNION SELECT delivery_id FROM delivered ANTI JOIN facilities USING (cod_cnes, competencia)
    UNION SELECT delivery_id FROM unstored ANTI JOIN occupation_codes USING (cod_cbo)
)
SELECT cod_cnes, competencia, profissional_nome, cns, cod_cbo, ch_ambulatorial_sus,
    ch_hospitalar_sus, ch_outros, vinculo, equipe_nome, equipe_ine, equipe_tipo
FROM unstored ANTI JOIN refused USING (delivery_id)
QUALIFY row_number() OVER (
    PARTITION BY cod_cnes, competencia, cns, cod_cbo ORDER BY delivery_id, line_no
) = 1
