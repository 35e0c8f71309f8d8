SELECT c.competencia,
    CASE
        WHEN snapshot_month IS NULL THEN 'dropped'
        WHEN rule_level = 'CONTEXTUAL'
            THEN if(is_listed, 'contextual_listed', 'contextual_unlisted')
        WHEN rule_level IS NOT NULL THEN 'fixed_rule'
        WHEN floor_level IS NOT NULL THEN 'facility_floor'
        ELSE 'unclassified'
    END AS step,
    count(*) AS n_claims, sum(c.qtd_apresentada)::BIGINT AS qtd_apresentada,
    count(DISTINCT (c.cod_proced, c.cod_cbo)) AS n_pairs,
    count(*) FILTER (snapshot_month < c.competencia) AS n_older_snapshot
FROM claims c LEFT JOIN ${claim_levels} USING (id)
GROUP BY ALL
