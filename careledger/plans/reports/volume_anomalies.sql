WITH monthly AS (
    SELECT cod_cnes, competencia, sum(qtd_apresentada)::BIGINT AS qtd_apresentada
    FROM claims
    GROUP BY ALL
), usual AS (
    SELECT cod_cnes, median(qtd_apresentada::DOUBLE) AS median,
        mad(qtd_apresentada::DOUBLE) AS deviation
    FROM monthly
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT *, if(qtd_apresentada > median, 'high', 'low') AS direction
FROM monthly JOIN usual USING (cod_cnes)
WHERE abs(qtd_apresentada - median) > 5 * deviation
