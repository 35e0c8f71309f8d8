-- The rows of the including statement's `drafts`, with the level that follows from each.
SELECT *, CASE
    WHEN natureza IN ('Exame Laboratorial', 'Exame de Imagem / Diagnóstico')
        THEN 'APOIO_DIAGNOSTICO'
    WHEN especialidade = 'Vigilância Sanitária' THEN 'VIGILANCIA'
    WHEN especialidade = 'TFD' THEN 'TFD'
    WHEN regexp_matches(
        lower(strip_accents(descricao)), 'urgencia|pronto atend|(^|[^\pL\d])upa($|[^\pL\d])'
    ) THEN 'URGENCIA'
    WHEN nivel_atencao IN ('APS', 'ESPECIALIZADA', 'HOSPITALAR') THEN nivel_atencao
    ELSE 'CONTEXTUAL'
END AS derived_level
FROM drafts
