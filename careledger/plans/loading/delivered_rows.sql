-- The delivered rows of the eight tables, typed, with the list of their offending cells.
WITH declared(target, required, optional) AS (
    VALUES
        ('occupation_codes', ['cod_cbo', 'descricao'], []),
        ('procedure_codes', ['cod_proced', 'descricao'], []),
        ('short_names', ['cod_cnes', 'nome_curto'], ['nome_oficial']),
        ('primary_care_list', ['cod_cbo'], ['descricao']),
        ('facilities', ['cod_cnes', 'competencia', 'nome_fantasia'],
            ['cnpj', 'tipo_estabelecimento', 'nivel_atencao', 'status', 'telefone', 'diretor',
                'location']),
        ('care_rules', ['cod_proced', 'cod_cbo', 'natureza', 'nivel_atencao'], ['especialidade']),
        ('roster', ['cod_cnes', 'competencia', 'profissional_nome', 'cns', 'cod_cbo'],
            ['ch_ambulatorial_sus', 'ch_hospitalar_sus', 'ch_outros', 'vinculo', 'equipe_nome',
                'equipe_ine', 'equipe_tipo']),
        ('claims',
            ['cod_cnes', 'competencia', 'cod_proced', 'cod_cbo', 'qtd_apresentada', 'qtd_aprovada'],
            ['val_apresentado', 'val_aprovado', 'situacao'])
), columns AS (
    SELECT target, required, unnest(required || optional) AS name FROM declared
), cells AS (
    SELECT delivery_id, target, line_no, name, list_contains(required, name) AS is_required,
        cells[name] AS raw,
        CASE
            WHEN name = 'competencia' THEN CASE
                WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\d') AND raw >= '0001'
                THEN try_cast(raw AS DATE)::VARCHAR END
            WHEN name[:3] IN ('qtd', 'ch_') THEN try_cast(
                regexp_extract(raw, '^[\t-\r\x{85}\p{Z}]*([+-]?\d+)', 1) AS INTEGER)::VARCHAR
            WHEN name[:4] = 'val_' THEN CASE
                WHEN regexp_full_match(raw, ' *[+-]?\d*\.?\d* *') AND regexp_matches(raw, '\d')
                THEN try_cast(round(try_cast(trim(raw, ' ') AS DECIMAL(38, 20)), 2)
                    AS DECIMAL(12, 2))::VARCHAR END
            WHEN name = 'situacao' THEN coalesce(raw, '')
            ELSE raw
        END AS typed
    FROM ${csv_scan} JOIN columns USING (target)
), gathered AS (
    SELECT delivery_id, target, line_no,
        map_from_entries(list((name, typed) ORDER BY name)) AS v,
        list({
            column_name: name,
            problem: CASE WHEN raw IS NULL THEN 'missing' ELSE 'unreadable' END,
            raw_value: raw
        }) FILTER (typed IS NULL AND (is_required OR raw IS NOT NULL)) AS violations
    FROM cells
    GROUP BY ALL
)
SELECT delivery_id, target, line_no, violations, v AS version,
    v['cod_cnes'] AS cod_cnes, v['competencia']::DATE AS competencia,
    v['cod_proced'] AS cod_proced, v['cod_cbo'] AS cod_cbo, v['cns'] AS cns,
    v['descricao'] AS descricao, v['nome_curto'] AS nome_curto, v['nome_oficial'] AS nome_oficial,
    v['nome_fantasia'] AS nome_fantasia, v['cnpj'] AS cnpj,
    v['tipo_estabelecimento'] AS tipo_estabelecimento, v['nivel_atencao'] AS nivel_atencao,
    v['status'] AS status, v['telefone'] AS telefone, v['diretor'] AS diretor,
    v['location'] AS location, v['natureza'] AS natureza, v['especialidade'] AS especialidade,
    v['profissional_nome'] AS profissional_nome,
    v['ch_ambulatorial_sus']::INTEGER AS ch_ambulatorial_sus,
    v['ch_hospitalar_sus']::INTEGER AS ch_hospitalar_sus, v['ch_outros']::INTEGER AS ch_outros,
    v['vinculo'] AS vinculo, v['equipe_nome'] AS equipe_nome, v['equipe_ine'] AS equipe_ine,
    v['equipe_tipo'] AS equipe_tipo,
    v['qtd_apresentada']::INTEGER AS qtd_apresentada, v['qtd_aprovada']::INTEGER AS qtd_aprovada,
    v['val_apresentado']::DECIMAL(12, 2) AS val_apresentado,
    v['val_aprovado']::DECIMAL(12, 2) AS val_aprovado, v['situacao'] AS situacao
FROM gathered
