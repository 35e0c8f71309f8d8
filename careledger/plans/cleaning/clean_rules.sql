WITH drafts AS (
    SELECT * REPLACE (
        CASE natureza
            WHEN 'Exame de Imagem' THEN 'Exame de Imagem / Diagnóstico'
            WHEN 'Teste Rápido' THEN 'Testes Rápidos e POCT'
            WHEN 'OPME' THEN 'Materiais e OPMEs'
            ELSE natureza
        END AS natureza
    )
    FROM rule_drafts
)
SELECT cod_proced, cod_cbo, natureza, especialidade, derived_level AS nivel_atencao
FROM ${derived_levels}
WHERE cod_proced <> '' AND cod_cbo <> '' AND natureza IN ${service_kinds}
QUALIFY line_no = min(line_no) OVER (PARTITION BY cod_proced, cod_cbo)
