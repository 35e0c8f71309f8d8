WITH cells AS (
    SELECT batch_id, file_name, line_no,
        nullif(trim(COLUMNS(* EXCLUDE (batch_id, file_name, line_no, received_at)), ' '), '')
    FROM report_lines
), numbers AS (
    SELECT * EXCLUDE (qtd_apresentada, qtd_aprovada, val_apresentado, val_aprovado),
        val_apresentado IS NULL AS no_claimed_money, val_aprovado IS NULL AS no_approved_money,
        regexp_replace(procedimento, '\D', '', 'g') AS digits,
        try_cast(replace(
            regexp_extract(COLUMNS('^qtd_'), '^-?(\d+|\d{1,3}(\.\d{3})+)$'), '.', ''
        ) AS INTEGER),
        try_cast(translate(
            regexp_extract(COLUMNS('^val_'), '^-?(\d+|\d{1,3}(\.\d{3})+)(,\d\d?)?$'), ',.', '.'
        ) AS DECIMAL(12, 2))
    FROM cells
)
SELECT batch_id, file_name, line_no, cnes AS cod_cnes,
    CASE WHEN regexp_full_match(mes_ano, '\d\d?/\d{4}') AND mes_ano NOT LIKE '%/0000'
        THEN try_strptime(mes_ano, '%m/%Y')::DATE END AS competencia,
    CASE WHEN len(digits) IN (9, 10) THEN digits[:9] END AS cod_proced,
    cbo AS cod_cbo, qtd_apresentada, qtd_aprovada, val_apresentado, val_aprovado,
    coalesce(nullif(situacao, 'APROVADO TOTALMENTE'), '') AS situacao,
    cod_cnes IS NOT NULL AND competencia IS NOT NULL AND cod_proced IS NOT NULL
        AND cod_cbo IS NOT NULL AND qtd_apresentada IS NOT NULL AND qtd_aprovada IS NOT NULL
        AND (no_claimed_money OR val_apresentado IS NOT NULL)
        AND (no_approved_money OR val_aprovado IS NOT NULL) AS is_valid
FROM numbers
