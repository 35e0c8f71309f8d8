WITH stored AS (
    FROM (
        SELECT 'care_rules' AS table_name, * FROM care_rules
        UNION ALL BY NAME SELECT 'primary_care_list' AS table_name, * FROM primary_care_list
    )
    QUALIFY id = min(id) OVER (PARTITION BY table_name, cod_proced, cod_cbo)
), proposed AS (
    SELECT 'care_rules' AS table_name, * FROM ${clean_rules}
    UNION ALL BY NAME SELECT 'primary_care_list' AS table_name, * FROM ${derive_primary_care_list}
)
SELECT p.table_name, p.cod_proced, p.cod_cbo,
    CASE
        WHEN s.id IS NULL AND (
            p.cod_cbo NOT IN (SELECT cod_cbo FROM occupation_codes)
            OR p.cod_proced IS NOT NULL AND p.cod_proced NOT IN (SELECT cod_proced FROM procedure_codes)
        ) THEN 'refused'
        WHEN s.id IS NULL THEN 'inserted'
        WHEN [p.natureza, p.especialidade, p.nivel_atencao, p.descricao]
            IS DISTINCT FROM [s.natureza, s.especialidade, s.nivel_atencao, s.descricao]
            THEN 'updated'
        ELSE 'kept'
    END AS action,
    s.id AS stored_id, p.natureza, p.especialidade, p.nivel_atencao, p.descricao
FROM proposed p
LEFT JOIN stored s ON s.cod_cbo = p.cod_cbo AND s.cod_proced IS NOT DISTINCT FROM p.cod_proced
UNION ALL
SELECT s.table_name, s.cod_proced, s.cod_cbo,
    if(s.cod_proced IS NULL AND EXISTS (FROM proposed WHERE cod_proced IS NULL), 'removed', 'kept'),
    s.id, s.natureza, s.especialidade, s.nivel_atencao, s.descricao
FROM stored s
ANTI JOIN proposed p ON s.cod_cbo = p.cod_cbo AND s.cod_proced IS NOT DISTINCT FROM p.cod_proced
