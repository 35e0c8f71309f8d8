SELECT cells['cod_cbo'] AS cod_cbo, min(cells['descricao']) AS descricao
FROM ${extract_rows}
WHERE kind = 'teams' AND cod_cbo IS NOT NULL
GROUP BY ALL
