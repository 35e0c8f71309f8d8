SELECT cod_cnes, competencia, cod_cbo, count(DISTINCT cns) AS n_people,
    coalesce(sum(ch_ambulatorial_sus), 0)::BIGINT AS weekly_hours,
    coalesce(sum(qtd_aprovada), 0)::BIGINT AS qtd_aprovada,
    if(weekly_hours > 0, coalesce(sum(qtd_aprovada), 0) / weekly_hours, NULL) AS per_weekly_hour,
    CASE
        WHEN n_people = 0 THEN 'no_staff' WHEN count(cod_proced) = 0 THEN 'no_claims' ELSE 'both'
    END AS finding
FROM (FROM claims UNION ALL BY NAME FROM roster)
GROUP BY cod_cnes, competencia, cod_cbo
