SELECT *
FROM ${facility_directory}
JOIN (
    SELECT cod_cnes, count(*) AS n_snapshots, min(competencia) AS first_month
    FROM facilities
    GROUP BY ALL
) USING (cod_cnes)
