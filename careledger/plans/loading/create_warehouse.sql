SELECT table_name, coalesce(strftime(competencia, '%Y-%m'), 'all') AS month, count(*) AS n_rows,
    min(id) AS min_id, max(id) AS max_id,
    CASE WHEN table_name = 'claims' THEN count(nullif(situacao, '')) END AS n_denied
FROM ${stored_rows}
GROUP BY table_name, month
