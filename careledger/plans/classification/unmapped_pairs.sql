SELECT cod_proced, cod_cbo, procedure_codes.descricao AS desc_procedimento,
    occupation_codes.descricao AS desc_cbo, count(*) AS n_claims,
    count(nullif(situacao, '')) AS n_denied, count(DISTINCT cod_cnes) AS n_facilities,
    sum(qtd_apresentada)::BIGINT AS qtd_apresentada, max(competencia) AS last_month
FROM claims
ANTI JOIN care_rules USING (cod_proced, cod_cbo)
LEFT JOIN procedure_codes USING (cod_proced)
LEFT JOIN occupation_codes USING (cod_cbo)
GROUP BY ALL
