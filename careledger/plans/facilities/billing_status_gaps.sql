WITH billed AS (
    SELECT cod_cnes, competencia, count(*) AS n FROM claims GROUP BY ALL
), calendar AS (
    SELECT cod_cnes, unnest((SELECT list(DISTINCT competencia) FROM claims)) AS competencia
    FROM (SELECT DISTINCT cod_cnes FROM facilities)
)
SELECT c.*,
    CASE
        WHEN status = 'ATIVO' AND now.n IS NULL AND earlier.n IS NOT NULL THEN 'silent'
        WHEN status = 'DESATIVADO' AND now.n IS NOT NULL THEN 'billed_while_closed'
    END AS finding,
    f.competencia AS snapshot_month, coalesce(now.n, 0) AS n_claims,
    earlier.competencia AS last_billed
FROM calendar c
ASOF JOIN facilities f ON c.cod_cnes = f.cod_cnes AND c.competencia >= f.competencia
ASOF LEFT JOIN billed earlier
    ON c.cod_cnes = earlier.cod_cnes AND c.competencia > earlier.competencia
LEFT JOIN billed now ON c.cod_cnes = now.cod_cnes AND c.competencia = now.competencia
WHERE finding IS NOT NULL
