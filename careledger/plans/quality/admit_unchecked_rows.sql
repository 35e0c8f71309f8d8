WITH everything AS (
    SELECT 'occupation_codes' AS table_name, * FROM occupation_codes
    UNION ALL BY NAME SELECT 'procedure_codes' AS table_name, * FROM procedure_codes
    UNION ALL BY NAME SELECT 'short_names' AS table_name, * FROM short_names
    UNION ALL BY NAME SELECT 'primary_care_list' AS table_name, * FROM primary_care_list
    UNION ALL BY NAME SELECT 'facilities' AS table_name, * FROM facilities
    UNION ALL BY NAME SELECT 'care_rules' AS table_name, * FROM care_rules
    UNION ALL BY NAME SELECT 'roster' AS table_name, * FROM roster
    UNION ALL BY NAME SELECT 'claims' AS table_name, * FROM claims
    UNION ALL BY NAME SELECT id AS source_id, * EXCLUDE (id) REPLACE (
        trim(cod_cnes, ' ') AS cod_cnes, trim(cod_proced, ' ') AS cod_proced,
        trim(cod_cbo, ' ') AS cod_cbo, trim(cns, ' ') AS cns
    ) FROM unchecked_rows
), declared (table_name, required) AS (
    VALUES ('occupation_codes', 'cod_cbo descricao'),
        ('procedure_codes', 'cod_proced descricao'),
        ('short_names', 'cod_cnes nome_curto'),
        ('primary_care_list', 'cod_cbo'),
        ('facilities', 'cod_cnes competencia nome_fantasia'),
        ('care_rules', 'cod_proced cod_cbo natureza nivel_atencao'),
        ('roster', 'cod_cnes competencia profissional_nome cns cod_cbo'),
        ('claims', 'cod_cnes competencia cod_proced cod_cbo qtd_apresentada qtd_aprovada')
), keyed AS (
    SELECT *, to_json(everything) AS cells,
        (table_name, cod_cnes, competencia, cod_proced, cod_cbo, cns, coalesce(situacao, '')) AS key
    FROM everything
), checked AS (
    SELECT *, min(id) OVER (PARTITION BY key) AS stored_id,
        CASE
            WHEN source_id IS NULL THEN NULL
            WHEN required IS NULL THEN 'unknown_table'
            WHEN list_contains([coalesce(cells ->> name, '') FOR name IN split(required, ' ')], '')
                THEN 'incomplete'
            WHEN table_name = 'care_rules' AND (
                natureza NOT IN ${service_kinds} OR nivel_atencao NOT IN (
                    'APS', 'ESPECIALIZADA', 'URGENCIA', 'HOSPITALAR', 'APOIO_DIAGNOSTICO',
                    'VIGILANCIA', 'TFD', 'CONTEXTUAL'
                )
            ) THEN 'invalid'
        END AS flaw
    FROM keyed LEFT JOIN declared USING (table_name)
), sound AS (
    FROM checked WHERE flaw IS NULL
), holders AS (
    SELECT DISTINCT ON (key) key, source_id AS first_id, cells AS held
    FROM sound ORDER BY key, id NULLS LAST, source_id
), judged AS (
    SELECT *,
        list_sort([
            name FOR name IN json_keys(cells)
            IF name NOT IN ('id', 'source_id', 'situacao')
                AND (cells ->> name) IS DISTINCT FROM (held ->> name)
        ]) AS differences,
        CASE
            WHEN flaw IS NOT NULL OR stored_id IS NOT NULL THEN flaw
            WHEN cod_cbo NOT IN (SELECT cod_cbo FROM sound WHERE table_name = 'occupation_codes')
                OR cod_proced NOT IN (SELECT cod_proced FROM sound WHERE table_name = 'procedure_codes')
                THEN 'unknown_code'
            WHEN competencia IS NOT NULL AND NOT EXISTS (
                FROM sound s WHERE s.table_name = 'facilities'
                    AND s.cod_cnes = c.cod_cnes AND s.competencia = c.competencia
            ) THEN 'orphan'
            WHEN source_id = first_id THEN 'admitted'
        END AS finding
    FROM checked c LEFT JOIN holders USING (key)
    WHERE source_id IS NOT NULL
)
SELECT table_name, source_id,
    coalesce(finding, if(differences = [], 'repeat', 'conflict')) AS outcome,
    stored_id, if(finding IS NULL, differences, []) AS differing
FROM judged
