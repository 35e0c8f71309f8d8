-- The whole load, step by step: every file with its outcome, and each of its rows with its fate.
-- A step may insert only from deliveries that have no fault at or before it.
WITH steps(step, target) AS (
    VALUES (1, 'occupation_codes'), (2, 'procedure_codes'), (3, 'short_names'),
        (4, 'primary_care_list'), (5, 'facilities'), (6, 'care_rules'), (7, 'roster'), (8, 'claims')
), known AS (
    SELECT DISTINCT [table_name, cod_cnes, competencia::VARCHAR, cod_proced, cod_cbo, cns, situacao]
        AS natural_key
    FROM ${stored_rows}
), delivered AS MATERIALIZED (
    SELECT d.*, known.natural_key IS NULL AS is_new
    FROM (
        SELECT *, [target, cod_cnes, competencia::VARCHAR, cod_proced, cod_cbo, cns, situacao]
            AS natural_key
        FROM ${delivered_rows} JOIN steps USING (target)
    ) d
    LEFT JOIN known ON known.natural_key IS NOT DISTINCT FROM d.natural_key
), invalid AS (
    SELECT delivery_id, step, 1 AS severity FROM delivered WHERE violations IS NOT NULL
    UNION SELECT delivery_id, 6, 1 FROM ${domain_violations}
), in_catalogues AS (
    SELECT d.* FROM delivered d
    ANTI JOIN invalid i ON i.delivery_id = d.delivery_id AND i.step <= d.step
    WHERE d.step <= 2
), unknown_codes AS (
    SELECT delivery_id, step, 3 AS severity FROM delivered
    WHERE is_new AND step > 2 AND (
        cod_cbo IS NOT NULL AND cod_cbo NOT IN (
            SELECT cod_cbo FROM occupation_codes
            UNION SELECT cod_cbo FROM in_catalogues WHERE step = 1)
        OR cod_proced IS NOT NULL AND cod_proced NOT IN (
            SELECT cod_proced FROM procedure_codes
            UNION SELECT cod_proced FROM in_catalogues WHERE step = 2))
), snapshots AS (
    SELECT cod_cnes, competencia FROM facilities
    UNION
    SELECT cod_cnes, competencia FROM delivered d
    ANTI JOIN (FROM invalid UNION FROM unknown_codes) f
        ON f.delivery_id = d.delivery_id AND f.step <= 5
    WHERE d.step = 5
), orphans AS (
    SELECT delivery_id, step, 2 AS severity
    FROM delivered ANTI JOIN snapshots USING (cod_cnes, competencia)
    WHERE step >= 7
), first_faults AS (
    SELECT delivery_id, step AS stop, ['invalid', 'orphan', 'unknown_code'][severity] AS fault
    FROM (FROM invalid UNION FROM orphans UNION FROM unknown_codes)
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY step, severity) = 1
), files AS (
    SELECT delivery_id, target,
        CASE
            WHEN step > stop THEN 'not_run' WHEN step = stop THEN fault ELSE 'loaded'
        END AS outcome
    FROM (SELECT DISTINCT delivery_id, target FROM load_lines)
    JOIN steps USING (target)
    LEFT JOIN first_faults USING (delivery_id)
)
SELECT delivery_id, target, outcome, line_no, competencia, qtd_aprovada,
    outcome = 'loaded' AND is_new AND row_number() OVER (
        PARTITION BY natural_key, outcome ORDER BY delivery_id, line_no
    ) = 1 AS is_inserted
FROM files LEFT JOIN delivered USING (delivery_id, target)
