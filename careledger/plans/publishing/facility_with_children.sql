WITH staff_pages AS (
    SELECT cod_cnes, competencia, page,
        list(struct_pack(id, cns, profissional_nome, cod_cbo, equipe_nome) ORDER BY id) AS posts
    FROM (
        SELECT *, ceil(row_number() OVER (PARTITION BY cod_cnes, competencia ORDER BY id) / 1000)
            AS page
        FROM roster
    )
    GROUP BY ALL
), claim_pages AS (
    SELECT cod_cnes, competencia, page, list(
        struct_pack(id, cod_proced, cod_cbo, qtd_apresentada, qtd_aprovada, situacao) ORDER BY id
    ) AS billed
    FROM (
        SELECT *, ceil(row_number() OVER (PARTITION BY cod_cnes, competencia ORDER BY id) / 1000)
            AS page
        FROM claims
    )
    GROUP BY ALL
)
SELECT cod_cnes, competencia, coalesce(page, 1)::INTEGER AS page, nome_fantasia,
    coalesce(posts, []) AS staff, coalesce(billed, []) AS claims
FROM facilities
LEFT JOIN (
    FROM staff_pages FULL JOIN claim_pages USING (cod_cnes, competencia, page)
) USING (cod_cnes, competencia)
