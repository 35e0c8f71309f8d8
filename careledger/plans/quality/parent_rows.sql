-- Every stored row that others may refer to.
SELECT 'facilities' AS parent_table, id AS parent_id, cod_cnes AS code, competencia FROM facilities
UNION ALL SELECT 'occupation_codes', id, cod_cbo, NULL FROM occupation_codes
UNION ALL SELECT 'procedure_codes', id, cod_proced, NULL FROM procedure_codes
