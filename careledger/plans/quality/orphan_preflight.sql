SELECT *, (
    SELECT max(f.competencia) FROM facilities f
    WHERE f.cod_cnes = o.cod_cnes AND f.competencia < o.competencia
) AS last_snapshot
FROM (
    SELECT delivery_id, target, cod_cnes, competencia, count(*) AS n_rows
    FROM ${delivered_rows} ANTI JOIN facilities USING (cod_cnes, competencia)
    WHERE target IN ('roster', 'claims') AND cod_cnes IS NOT NULL AND competencia IS NOT NULL
    GROUP BY ALL
) o
