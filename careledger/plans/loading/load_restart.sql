SELECT table_name, coalesce(strftime(competencia, '%Y-%m'), 'all') AS month, count(*) AS n_rows,
    count(*) AS n_ids, count(*) FILTER (is_new) AS n_new, sum(qtd_aprovada)::BIGINT AS qtd_aprovada
FROM (
    SELECT table_name, competencia, qtd_aprovada, false AS is_new FROM ${stored_rows}
    UNION ALL
    SELECT target, competencia, qtd_aprovada, true FROM ${load_trace} WHERE is_inserted
)
GROUP BY ALL
