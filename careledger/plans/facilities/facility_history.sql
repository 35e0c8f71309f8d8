WITH compared AS (
    SELECT *, [nome_fantasia, cnpj, tipo_estabelecimento, nivel_atencao, status, telefone, diretor,
            location] AS now,
        lag(now) OVER (PARTITION BY cod_cnes ORDER BY competencia) AS was
    FROM facilities
), periods AS (
    SELECT *, lead(competencia) OVER (PARTITION BY cod_cnes ORDER BY competencia) AS valid_to
    FROM compared
    WHERE now IS DISTINCT FROM was
)
SELECT cod_cnes, competencia AS valid_from, valid_to,
    p.* EXCLUDE (id, cod_cnes, competencia, valid_to, now, was),
    (
        SELECT count(*) FROM facilities f
        WHERE f.cod_cnes = p.cod_cnes AND f.competencia >= p.competencia
            AND f.competencia < coalesce(p.valid_to, 'infinity')
    ) AS n_snapshots,
    list_filter(
        ['nome_fantasia', 'cnpj', 'tipo_estabelecimento', 'nivel_atencao', 'status', 'telefone',
            'diretor', 'location'],
        lambda name, i: was IS NOT NULL AND now[i] IS DISTINCT FROM was[i]
    ) AS changed
FROM periods p
