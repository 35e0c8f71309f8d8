SELECT zoom, floor(lat * scale)::INTEGER AS cell_lat, floor(lon * scale)::INTEGER AS cell_lon,
    count(*) AS n_facilities, avg(lat::DOUBLE) AS lat, avg(lon::DOUBLE) AS lon,
    coalesce(sum(approved), 0)::BIGINT AS qtd_aprovada
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([1, 10, 100]) AS scale FROM ${located_facilities})
LEFT JOIN (SELECT cod_cnes, sum(qtd_aprovada) AS approved FROM claims GROUP BY ALL) USING (cod_cnes)
GROUP BY ALL
