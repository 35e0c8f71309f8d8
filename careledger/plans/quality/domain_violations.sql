WITH rules AS (SELECT * FROM ${csv_scan} WHERE target = 'care_rules')
SELECT delivery_id, line_no, 'natureza' AS column_name, cells['natureza'] AS raw_value
FROM rules
WHERE cells['natureza'] NOT IN ${service_kinds}
UNION ALL
SELECT delivery_id, line_no, 'nivel_atencao', cells['nivel_atencao']
FROM rules
-- The levels of care that a rule may name.
WHERE cells['nivel_atencao'] NOT IN (
    'APS', 'ESPECIALIZADA', 'URGENCIA', 'HOSPITALAR', 'APOIO_DIAGNOSTICO', 'VIGILANCIA', 'TFD',
    'CONTEXTUAL'
)
