WITH staff AS (
    SELECT cod_cnes, date_trunc('month', competencia)::DATE AS competencia,
        list(DISTINCT cns) AS people
    FROM roster
    GROUP BY ALL
), compared AS (
    SELECT now.cod_cnes, now.competencia, len(now.people) AS n_now, len(was.people) AS n_before,
        len(list_intersect(now.people, was.people)) AS n_stayed
    FROM staff now
    JOIN staff was ON was.cod_cnes = now.cod_cnes
        AND was.competencia = now.competencia - INTERVAL 1 MONTH
)
SELECT cod_cnes, competencia, n_now - n_stayed AS n_joined, n_before - n_stayed AS n_left, n_stayed,
    n_left / n_before AS leave_rate
FROM compared
