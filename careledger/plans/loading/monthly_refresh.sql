WITH all_snapshots AS (
    SELECT * EXCLUDE (id) FROM facilities
    UNION ALL
    SELECT * EXCLUDE (extract_id, line_no)
    FROM ${clean_facility_extract} ANTI JOIN facilities USING (cod_cnes, competencia)
    QUALIFY row_number() OVER (PARTITION BY cod_cnes, competencia ORDER BY extract_id, line_no) = 1
), all_claims AS ${claims_after_reports}
SELECT competencia, nivel_atencao_efetivo, count(*) AS n_claims, count(batch_id) AS n_new,
    sum(qtd_apresentada)::BIGINT AS qtd_apresentada, sum(qtd_aprovada)::BIGINT AS qtd_aprovada
FROM (WITH claims AS (FROM all_claims), facilities AS (FROM all_snapshots) FROM ${claim_levels})
GROUP BY ALL
