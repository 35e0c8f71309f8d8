-- Every pair that truly reaches the threshold, found by comparing all that share a procedure.
WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY cod_cnes) AS size
    FROM (SELECT DISTINCT cod_cnes, cod_proced FROM claims)
    QUALIFY size >= 10
)
SELECT a.cod_cnes AS cnes_a, b.cod_cnes AS cnes_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS similarity
FROM offers a JOIN offers b ON a.cod_proced = b.cod_proced AND a.cod_cnes < b.cod_cnes
GROUP BY a.cod_cnes, b.cod_cnes, a.size, b.size
HAVING 10 * n_shared >= 7 * (a.size + b.size - n_shared)
