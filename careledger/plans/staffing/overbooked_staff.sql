SELECT cns, competencia,
    sum(list_sum([ch_ambulatorial_sus, ch_hospitalar_sus, ch_outros]))::BIGINT AS weekly_hours,
    count(*) AS n_posts, list(DISTINCT cod_cnes ORDER BY cod_cnes) AS facilities
FROM roster
GROUP BY ALL
HAVING weekly_hours > 60
