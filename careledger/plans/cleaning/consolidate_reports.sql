SELECT batch_id, cod_cnes, competencia, cod_proced, cod_cbo, situacao,
    sum(COLUMNS('^qtd_'))::BIGINT, sum(COLUMNS('^val_'))::DECIMAL(22, 2)
FROM ${parse_report_lines} ANTI JOIN ${report_batch_guards} USING (batch_id)
WHERE is_valid
GROUP BY ALL
