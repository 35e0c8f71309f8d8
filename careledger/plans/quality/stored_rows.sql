-- Every stored row with its natural key. Key columns that its table lacks are null.
SELECT 'claims' AS table_name, id, cod_cnes, competencia, cod_proced, cod_cbo, situacao,
    qtd_aprovada
FROM claims
UNION ALL BY NAME SELECT 'roster' AS table_name, id, cod_cnes, competencia, cod_cbo, cns FROM roster
UNION ALL BY NAME SELECT 'care_rules' AS table_name, id, cod_proced, cod_cbo FROM care_rules
UNION ALL BY NAME SELECT 'facilities' AS table_name, id, cod_cnes, competencia FROM facilities
UNION ALL BY NAME SELECT 'primary_care_list' AS table_name, id, cod_cbo FROM primary_care_list
UNION ALL BY NAME SELECT 'short_names' AS table_name, id, cod_cnes FROM short_names
UNION ALL BY NAME SELECT 'procedure_codes' AS table_name, id, cod_proced FROM procedure_codes
UNION ALL BY NAME SELECT 'occupation_codes' AS table_name, id, cod_cbo FROM occupation_codes
