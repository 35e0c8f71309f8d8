SELECT needed.*, f.competencia AS copied_from, f.* EXCLUDE (id, cod_cnes, competencia)
FROM (
    (SELECT cod_cnes, competencia FROM claims UNION SELECT cod_cnes, competencia FROM roster)
    EXCEPT SELECT cod_cnes, competencia FROM facilities
) needed
ASOF LEFT JOIN facilities f USING (cod_cnes, competencia)
