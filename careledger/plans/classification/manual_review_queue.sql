SELECT cod_cnes, cod_proced, cod_cbo, count(*) AS n_claims,
    sum(qtd_apresentada)::BIGINT AS qtd_apresentada,
    min(competencia) AS first_month, max(competencia) AS last_month
FROM claims JOIN ${documented_care_level} USING (id)
WHERE nivel_documentado = 'REVISAO MANUAL'
GROUP BY ALL
