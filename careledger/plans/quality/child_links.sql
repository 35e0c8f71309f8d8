-- One row per stored row and parent that it refers to.
SELECT 'primary_care_list' AS child_table, id AS child_id, 'occupation_codes' AS parent_table,
    cod_cbo AS code, NULL::DATE AS competencia
FROM primary_care_list
UNION ALL SELECT 'care_rules', id, 'occupation_codes', cod_cbo, NULL FROM care_rules
UNION ALL SELECT 'care_rules', id, 'procedure_codes', cod_proced, NULL FROM care_rules
UNION ALL SELECT 'roster', id, 'occupation_codes', cod_cbo, NULL FROM roster
UNION ALL SELECT 'roster', id, 'facilities', cod_cnes, competencia FROM roster
UNION ALL SELECT 'claims', id, 'occupation_codes', cod_cbo, NULL FROM claims
UNION ALL SELECT 'claims', id, 'procedure_codes', cod_proced, NULL FROM claims
UNION ALL SELECT 'claims', id, 'facilities', cod_cnes, competencia FROM claims
