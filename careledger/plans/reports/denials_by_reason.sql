SELECT competencia, cod_cnes, situacao,
    CASE
        WHEN strip_accents(situacao) ILIKE '%teto fisico%' THEN 'physical_ceiling'
        WHEN strip_accents(situacao) ILIKE '%teto financeiro%' THEN 'financial_ceiling'
        ELSE 'other'
    END AS cause,
    count(*) AS n_claims, sum(COLUMNS('^qtd_'))::BIGINT,
    (sum(qtd_apresentada) - sum(qtd_aprovada))::BIGINT AS qtd_denied
FROM claims
WHERE situacao <> ''
GROUP BY ALL
