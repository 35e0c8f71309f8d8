SELECT extract_id, line_no, cells['CNES'] AS cod_cnes, competencia,
    cells['NOME FANTASIA'] AS nome_fantasia, cells['CNPJ DO ESTABELECIMENTO'] AS cnpj,
    cells['TIPO NOVO DO ESTABELECIMENTO'] AS tipo_estabelecimento,
    cells['NÍVEL DE ATENÇÃO'] AS nivel_atencao, cells['STATUS DO ESTABELECIMENTO'] AS status,
    cells['TELEFONE'] AS telefone, cells['DIRETOR RESPONSÁVEL'] AS diretor,
    cells['location'] AS location
FROM ${extract_rows}
WHERE kind = 'facilities'
    AND cod_cnes IS NOT NULL AND competencia IS NOT NULL AND nome_fantasia IS NOT NULL
