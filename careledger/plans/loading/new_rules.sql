-- The rows that loading the rules inserts, apart from their ids.
WITH delivered AS (
    SELECT * FROM ${delivered_rows} WHERE target = 'care_rules'
), unstored AS (
    SELECT * FROM delivered ANTI JOIN care_rules USING (cod_proced, cod_cbo)
), refused AS (
    SELECT delivery_id FROM delivered WHERE violations IS NOT NULL
    UNION SELECT delivery_id FROM ${domain_violations}
    UNION SELECT delivery_id FROM unstored ANTI JOIN procedure_codes USING (cod_proced)
    UNION SELECT delivery_id FROM unstored ANTI JOIN occupation_codes USING (cod_cbo)
)
SELECT cod_proced, cod_cbo, natureza, especialidade, nivel_atencao
FROM unstored ANTI JOIN refused USING (delivery_id)
QUALIFY row_number() OVER (PARTITION BY cod_proced, cod_cbo ORDER BY delivery_id, line_no) = 1
