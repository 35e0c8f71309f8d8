WITH posts AS (
    SELECT *, [
        cells['carga_horaria_ambulatorial_sus'],
        cells['carga_horaria_hospitalar_sus'],
        cells['carga_horaria_outros']
    ] AS texts, list_transform(texts, lambda text: try_cast(
        regexp_extract(text, '^[\t-\r\x{85}\p{Z}]*([+-]?\d+)', 1) AS INTEGER
    )) AS weekly
    FROM ${extract_rows}
    WHERE kind = 'roster'
)
SELECT extract_id, line_no, cells['cnes'] AS cod_cnes, competencia,
    cells['profissional_nome'] AS profissional_nome, cells['profissional_cns'] AS cns,
    cells['profissional_cbo'] AS cod_cbo,
    weekly[1] AS ch_ambulatorial_sus, weekly[2] AS ch_hospitalar_sus, weekly[3] AS ch_outros,
    cells['profissional_vinculo'] AS vinculo, cells['equipe_nome'] AS equipe_nome,
    cells['equipe_ine'] AS equipe_ine, cells['TIPO EQUIPE'] AS equipe_tipo
FROM posts
WHERE cod_cnes || profissional_nome || cns || cod_cbo IS NOT NULL AND competencia IS NOT NULL
    AND list_count(weekly) = list_count(texts)
