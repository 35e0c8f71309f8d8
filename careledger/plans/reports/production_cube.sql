SELECT grouping(competencia, tipo_estabelecimento, nivel_atencao_efetivo, natureza)::INTEGER
        AS rolled_up,
    competencia, tipo_estabelecimento, nivel_atencao_efetivo, natureza,
    count(*) AS n_claims, count(DISTINCT cod_cnes) AS n_facilities, sum(COLUMNS('^qtd_'))::BIGINT
FROM ${claim_levels}
GROUP BY CUBE (competencia, tipo_estabelecimento, nivel_atencao_efetivo, natureza)
HAVING count(*) > 0
