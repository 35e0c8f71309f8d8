SELECT claims.id, cod_cnes, competencia, if(facilities.id IS NULL, 'held', 'released') AS state,
    facilities.id AS snapshot_id
FROM claims LEFT JOIN facilities USING (cod_cnes, competencia)
