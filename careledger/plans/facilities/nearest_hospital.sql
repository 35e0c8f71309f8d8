SELECT cod_cnes, first(other ORDER BY metres, other) AS hospital_cnes, min(metres) AS distance_m,
    count(other) AS n_in_reach
FROM ${located_facilities}
LEFT JOIN (
    FROM ${facility_distances}
    WHERE metres <= 100000 AND other_status = 'ATIVO' AND contains(other_levels, 'HOSPITALAR')
) USING (cod_cnes)
WHERE status = 'ATIVO' AND contains(nivel_atencao, '01 ATENCAO BASICA')
GROUP BY ALL
