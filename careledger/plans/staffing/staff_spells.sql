WITH posts AS (
    SELECT *, date_trunc('month', competencia)::DATE AS held, held - to_months(
        dense_rank() OVER (PARTITION BY cns, cod_cnes, cod_cbo ORDER BY held)::INTEGER
    ) AS spell
    FROM roster
), spells AS (
    SELECT cns, cod_cnes, cod_cbo, min(held) AS first_month, max(held) AS last_month
    FROM posts
    GROUP BY cns, cod_cnes, cod_cbo, spell
)
SELECT *, datediff('month', first_month, last_month)::INTEGER + 1 AS n_months,
    datediff('month', lag(last_month) OVER same_post, first_month)::INTEGER - 1 AS months_away,
    last_month = max(last_month) OVER () AS is_open
FROM spells
WINDOW same_post AS (PARTITION BY cns, cod_cnes, cod_cbo ORDER BY first_month)
