WITH everything AS (
    SELECT 'occupation_codes' AS table_name, id, cod_cbo FROM occupation_codes
    UNION ALL BY NAME SELECT 'procedure_codes' AS table_name, id, cod_proced FROM procedure_codes
    UNION ALL BY NAME SELECT 'short_names' AS table_name, id, cod_cnes FROM short_names
    UNION ALL BY NAME SELECT 'primary_care_list' AS table_name, id, cod_cbo FROM primary_care_list
    UNION ALL BY NAME SELECT 'facilities' AS table_name, id, cod_cnes, competencia FROM facilities
    UNION ALL BY NAME SELECT 'care_rules' AS table_name, * FROM care_rules
    UNION ALL BY NAME SELECT 'roster' AS table_name, * FROM roster
    UNION ALL BY NAME SELECT 'claims' AS table_name, * FROM claims
), judged AS (
    SELECT table_name, id AS source_id, cod_cnes, competencia,
        CASE
            WHEN id > min(id) OVER (
                PARTITION BY table_name, cod_cnes, competencia, cod_proced, cod_cbo, cns,
                    coalesce(situacao, '')
            ) THEN 'duplicate'
            WHEN natureza NOT IN ${service_kinds} OR nivel_atencao NOT IN (
                'APS', 'ESPECIALIZADA', 'URGENCIA', 'HOSPITALAR', 'APOIO_DIAGNOSTICO',
                'VIGILANCIA', 'TFD', 'CONTEXTUAL'
            ) THEN 'invalid'
            WHEN cod_cbo IS NOT NULL AND cod_cbo NOT IN (SELECT cod_cbo FROM occupation_codes)
                OR cod_proced IS NOT NULL AND cod_proced NOT IN (SELECT cod_proced FROM procedure_codes)
                THEN 'unknown_code'
            WHEN competencia < coalesce(first_month, DATE 'infinity') THEN 'orphan'
            ELSE 'kept'
        END AS outcome
    FROM everything
    LEFT JOIN (SELECT cod_cnes, min(competencia) AS first_month FROM facilities GROUP BY ALL)
        USING (cod_cnes)
), months AS (
    SELECT DISTINCT cod_cnes, competencia FROM judged
    WHERE outcome = 'kept' AND competencia IS NOT NULL
)
FROM judged
UNION ALL
SELECT table_name, source_id, m.cod_cnes, m.competencia, 'added'
FROM months m
ASOF JOIN (FROM judged WHERE table_name = 'facilities' AND outcome = 'kept') s
    ON m.cod_cnes = s.cod_cnes AND m.competencia >= s.competencia
WHERE m.competencia > s.competencia
