WITH monthly AS (
    SELECT cod_cnes, coalesce(especialidade, 'SEM ESPECIALIDADE') AS especialidade,
        date_trunc('month', competencia)::DATE AS billed, sum(qtd_aprovada) AS n
    FROM claims LEFT JOIN care_rules USING (cod_proced, cod_cbo)
    GROUP BY ALL
), calendar AS (
    SELECT cod_cnes, especialidade, min(billed) AS began,
        unnest(generate_series(min(billed), max(billed), INTERVAL 1 MONTH))::DATE AS competencia
    FROM monthly
    GROUP BY cod_cnes, especialidade
), aged AS (
    SELECT *, datediff('month', billed, competencia) AS age,
        datediff('month', began, competencia) AS history
    FROM calendar JOIN monthly USING (cod_cnes, especialidade)
)
SELECT cod_cnes, especialidade, competencia,
    sum(if(age = 0, n, 0))::BIGINT AS qtd_aprovada,
    (sum(if(age = 1, n, 0)) FILTER (history >= 1))::BIGINT AS previous_month,
    (sum(if(age = 12, n, 0)) FILTER (history >= 12))::BIGINT AS previous_year,
    sum(if(age BETWEEN 0 AND 11, n, 0))::BIGINT AS trailing_12
FROM aged
GROUP BY ALL
