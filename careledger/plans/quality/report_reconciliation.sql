WITH reported AS (
    SELECT cod_cnes, competencia, cod_proced, cod_cbo, situacao,
        arg_max(qtd_apresentada, batch_id) AS report_apresentada,
        arg_max(qtd_aprovada, batch_id) AS report_aprovada
    FROM ${consolidate_reports}
    GROUP BY ALL
), kept AS (
    SELECT cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, '') AS situacao,
        sum(qtd_apresentada)::BIGINT AS stored_apresentada,
        sum(qtd_aprovada)::BIGINT AS stored_aprovada
    FROM claims
    GROUP BY ALL
), both_sides AS (
    SELECT * FROM reported FULL JOIN kept
        USING (cod_cnes, competencia, cod_proced, cod_cbo, situacao)
    WINDOW facility_month AS (PARTITION BY cod_cnes, competencia)
    QUALIFY count(report_aprovada) OVER facility_month > 0
        AND count(stored_aprovada) OVER facility_month > 0
)
SELECT cod_cnes, competencia, cod_proced, cod_cbo, situacao,
    CASE
        WHEN stored_aprovada IS NULL THEN 'only_report'
        WHEN report_aprovada IS NULL THEN 'only_stored'
        ELSE 'different'
    END AS finding,
    report_apresentada, report_aprovada, stored_apresentada, stored_aprovada
FROM both_sides
WHERE report_apresentada IS DISTINCT FROM stored_apresentada
    OR report_aprovada IS DISTINCT FROM stored_aprovada
