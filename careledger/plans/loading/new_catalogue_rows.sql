-- The rows that loading the four code tables inserts, apart from their ids.
WITH sound AS (
    SELECT * FROM ${delivered_rows}
    WHERE target IN ('occupation_codes', 'procedure_codes', 'short_names', 'primary_care_list')
    QUALIFY count(violations) OVER (PARTITION BY delivery_id, target) = 0
), accepted AS (
    SELECT *, target AS table_name, coalesce(cod_cbo, cod_proced, cod_cnes) AS code
    FROM sound
    QUALIFY target <> 'primary_care_list' OR bool_and(cod_cbo IN (
        SELECT cod_cbo FROM primary_care_list
        UNION SELECT cod_cbo FROM occupation_codes
        UNION SELECT cod_cbo FROM sound WHERE target = 'occupation_codes'
    )) OVER (PARTITION BY delivery_id, target)
)
SELECT table_name, code, coalesce(descricao, nome_curto) AS label, nome_oficial
FROM accepted
ANTI JOIN (
    SELECT table_name, coalesce(cod_cbo, cod_proced, cod_cnes) AS code FROM ${stored_rows}
) USING (table_name, code)
QUALIFY row_number() OVER (PARTITION BY table_name, code ORDER BY delivery_id, line_no) = 1
