SELECT cod_proced, cod_cbo, count(*) AS n_claims, nivel_atencao
FROM claims LEFT JOIN care_rules USING (cod_proced, cod_cbo)
GROUP BY ALL
HAVING count(*) * 2000 >= (SELECT count(*) FROM claims)
