WITH priced AS (
    SELECT *, round((val_apresentado * 1000)::BIGINT // qtd_apresentada * 0.001, 2)::DECIMAL(12, 2)
        AS unit_price
    FROM claims
    WHERE qtd_apresentada > 0 AND val_apresentado > 0
), usual AS (
    SELECT cod_proced AS code, year(competencia) AS priced_in, count(*) AS n_compared,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY ALL
)
SELECT id, cod_cnes, competencia, cod_proced, unit_price, median_price, n_compared
FROM priced JOIN usual ON code = cod_proced AND priced_in = year(competencia)
WHERE n_compared >= 5 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
