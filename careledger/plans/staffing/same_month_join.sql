SELECT cod_cnes, competencia, max(nome_fantasia) AS nome_fantasia, max(status) AS status,
    count(cod_proced) AS n_claims, coalesce(sum(qtd_apresentada), 0)::BIGINT AS qtd_apresentada,
    coalesce(sum(qtd_aprovada), 0)::BIGINT AS qtd_aprovada,
    count(cns) AS n_posts, count(DISTINCT cns) AS n_people,
    coalesce(sum(ch_ambulatorial_sus), 0)::BIGINT AS outpatient_hours
FROM (FROM facilities UNION ALL BY NAME FROM claims UNION ALL BY NAME FROM roster)
GROUP BY ALL
