SELECT cells['cnes'] AS cod_cnes, cells['nome_curto'] AS nome_curto,
    cells['nome_oficial'] AS nome_oficial
FROM ${extract_rows}
WHERE kind = 'names' AND cod_cnes IS NOT NULL AND nome_curto IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cod_cnes ORDER BY extract_id, line_no) = 1
