SELECT target, min(delivery_id) AS delivery_id,
    first(line_no ORDER BY delivery_id, line_no) AS line_no,
    cod_cnes, competencia, cod_proced, cod_cbo, cns, situacao, count(*) AS n_rows,
    count(DISTINCT delivery_id) AS n_deliveries, count(DISTINCT version) AS n_versions
FROM ${delivered_rows}
WHERE violations IS NULL
GROUP BY ALL
HAVING count(*) > 1
