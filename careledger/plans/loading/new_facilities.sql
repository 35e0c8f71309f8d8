-- The rows that loading the facilities inserts, apart from their ids.
WITH accepted AS (
    SELECT * FROM ${delivered_rows}
    WHERE target = 'facilities'
    QUALIFY count(violations) OVER (PARTITION BY delivery_id) = 0
)
SELECT cod_cnes, competencia, nome_fantasia, cnpj, tipo_estabelecimento, nivel_atencao, status,
    telefone, diretor, location
FROM accepted ANTI JOIN facilities USING (cod_cnes, competencia)
QUALIFY row_number() OVER (PARTITION BY cod_cnes, competencia ORDER BY delivery_id, line_no) = 1
