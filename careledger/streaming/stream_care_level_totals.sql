SELECT cod_cnes, competencia, nivel_atencao_efetivo, count(*) AS n_claims,
    count(*) FILTER (is_glosada) AS n_denied, sum(COLUMNS('^qtd_'))::BIGINT
FROM ${claim_levels}
GROUP BY ALL
