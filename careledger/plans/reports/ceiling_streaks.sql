WITH hits AS (
    SELECT *, date_trunc('month', competencia)::DATE AS hit,
        hit - to_months(dense_rank() OVER (PARTITION BY cod_cnes ORDER BY hit)::INTEGER) AS streak
    FROM ${denials_by_reason}
    WHERE cause <> 'other'
)
SELECT cod_cnes, min(hit) AS first_month, max(hit) AS last_month,
    count(DISTINCT hit)::INTEGER AS n_months, sum(n_claims)::BIGINT AS n_claims,
    sum(qtd_denied)::BIGINT AS qtd_denied,
    max(hit) = (SELECT date_trunc('month', max(competencia)) FROM claims) AS is_ongoing
FROM hits
GROUP BY cod_cnes, streak
HAVING n_months >= 3
