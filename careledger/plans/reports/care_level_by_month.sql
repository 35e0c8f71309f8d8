SELECT *, qtd_aprovada / nullif(sum(qtd_aprovada) OVER (PARTITION BY competencia), 0) AS month_share
FROM (
    SELECT competencia, nivel_atencao_efetivo, count(*) AS n_claims,
        count(*) FILTER (is_glosada) AS n_denied, count(DISTINCT cod_cnes) AS n_facilities,
        sum(COLUMNS('^qtd_'))::BIGINT
    FROM ${claim_levels}
    GROUP BY ALL
)
