WITH all_snapshots AS (
    SELECT cod_cnes, competencia FROM facilities
    UNION SELECT cod_cnes, competencia FROM ${clean_facility_extract}
), batches AS ${consolidate_reports},
unstored AS (
    SELECT *
    FROM batches ANTI JOIN claims USING (cod_cnes, competencia, cod_proced, cod_cbo, situacao)
), refused AS (
    SELECT batch_id FROM batches
    WHERE try_cast(qtd_apresentada AS INTEGER) IS NULL OR try_cast(qtd_aprovada AS INTEGER) IS NULL
        OR greatest(abs(val_apresentado), abs(val_aprovado)) >= 10000000000
    UNION SELECT batch_id FROM batches ANTI JOIN all_snapshots USING (cod_cnes, competencia)
    UNION SELECT batch_id FROM unstored ANTI JOIN procedure_codes USING (cod_proced)
    UNION SELECT batch_id FROM unstored ANTI JOIN occupation_codes USING (cod_cbo)
)
SELECT * FROM claims
UNION ALL BY NAME
SELECT * FROM unstored ANTI JOIN refused USING (batch_id)
QUALIFY batch_id = min(batch_id) OVER (
    PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, situacao
)
