SELECT table_name, cod_cnes, competencia, cod_proced, cod_cbo, cns, situacao,
    count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
FROM ${stored_rows}
GROUP BY ALL
HAVING count(*) > 1
